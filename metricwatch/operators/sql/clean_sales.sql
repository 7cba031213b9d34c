-- Clean invoice lines: stripped codes and text, return flag, line amounts and calendar keys.
-- Drops lines with a missing or negative price, or with price and quantity both 0.
WITH kept AS (
  SELECT *,
    regexp_replace(InvoiceNo, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS inv,
    try_cast(regexp_replace(CustomerID, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS cust
  FROM invoice_lines
  WHERE UnitPrice IS NOT NULL AND UnitPrice >= 0
    AND NOT coalesce(UnitPrice = 0 AND Quantity = 0, false)
)
SELECT
  inv AS InvoiceNo,
  upper(regexp_replace(StockCode, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS StockCode,
  upper(regexp_replace(coalesce(Description, 'UNKNOWN'), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS Description,
  Quantity,
  InvoiceDate,
  UnitPrice,
  CASE WHEN isnan(cust) THEN NULL ELSE cust END AS CustomerID,
  regexp_replace(Country, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS Country,
  coalesce(Quantity < 0, false) OR coalesce(starts_with(inv, 'C'), false) AS IsReturn,
  abs(Quantity) AS QuantityAbs,
  Quantity * UnitPrice AS LineRevenue,
  abs(Quantity) * UnitPrice AS LineRevenueAbs,
  CAST(InvoiceDate AS DATE) AS Date,
  strftime(InvoiceDate, '%Y-%W') AS YearWeek,
  strftime(InvoiceDate, '%Y-%m') AS YearMonth
FROM kept
