-- Weekly supplier performance over sold lines with a product row.
SELECT YearWeek, SupplierClean,
  CAST(coalesce(SUM(CAST(LineRevenueAbs AS DECIMAL(28,6))), 0) AS DOUBLE) AS Revenue,
  CAST(SUM(Quantity) AS BIGINT) AS Units,
  CAST(AVG(CAST(UnitPrice AS DECIMAL(28,6))) AS DOUBLE) AS AvgUnitPrice,
  COUNT(DISTINCT InvoiceNo) AS Orders
FROM enrich_sales
WHERE Quantity > 0 AND SupplierClean IS NOT NULL
GROUP BY YearWeek, SupplierClean
