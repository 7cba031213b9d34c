-- Clean refund claims: normalised code, return-reason aliases, booking day.
SELECT
  InvoiceDate,
  upper(regexp_replace(StockCode, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS StockCode,
  ReturnReason,
  RefundAmount,
  CASE ReturnReason WHEN 'damaged' THEN 'Damaged' WHEN 'WRONG ITEM' THEN 'Wrong Item'
    ELSE coalesce(ReturnReason, 'Unspecified') END AS ReturnReasonClean,
  CAST(InvoiceDate AS DATE) AS Date
FROM return_lines
