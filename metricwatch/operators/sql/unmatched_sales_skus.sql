-- Sold codes without a product row.
SELECT StockCode, COUNT(*) AS Lines,
  CAST(coalesce(SUM(CASE WHEN Quantity > 0 THEN Quantity END), 0) AS BIGINT) AS UnitsSold,
  CAST(coalesce(SUM(CAST(LineRevenueAbs AS DECIMAL(28,6))), 0) AS DOUBLE) AS GrossRevenue
FROM clean_sales
WHERE StockCode NOT IN (SELECT StockCode FROM clean_products WHERE StockCode IS NOT NULL)
GROUP BY StockCode
