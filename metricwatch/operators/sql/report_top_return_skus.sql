-- The 20 SKUs with the largest refunded value from negative-quantity lines.
WITH s AS (
  SELECT StockCode,
    CAST(coalesce(SUM(CAST(-Quantity * UnitPrice AS DECIMAL(28,6))), 0) AS DOUBLE) AS RefundAmt,
    COUNT(*) AS ReturnLines
  FROM enrich_sales WHERE Quantity < 0 GROUP BY StockCode
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY RefundAmt DESC, StockCode) AS INTEGER) AS Rank, StockCode, RefundAmt, ReturnLines
  FROM s WHERE RefundAmt > 0
) WHERE Rank <= 20
