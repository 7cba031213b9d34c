-- One-row quality profile of clean sales.
SELECT COUNT(*) AS TotalRows,
  CAST(MIN(InvoiceDate) AS DATE) AS FirstDate,
  CAST(MAX(InvoiceDate) AS DATE) AS LastDate,
  COUNT(DISTINCT InvoiceNo) AS UniqueInvoices,
  COUNT(DISTINCT StockCode) AS UniqueSKUs,
  CAST(SUM(CASE WHEN IsReturn THEN 1 ELSE 0 END) AS BIGINT) AS ReturnRows,
  round_even(SUM(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END) / COUNT(*) * 100, 1) AS MissingCustomerPct,
  round_even(SUM(CASE WHEN Description = 'UNKNOWN' THEN 1 ELSE 0 END) / COUNT(*) * 100, 1) AS MissingDescriptionPct
FROM clean_sales
