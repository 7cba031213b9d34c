-- The 5 SKUs with the largest returned line value in the 8 days up to each profit alert.
WITH a AS (SELECT DISTINCT Date AS AlertDate FROM dedupe_alerts WHERE KPI = 'Profit'),
amt AS (
  SELECT a.AlertDate, e.StockCode,
    CAST(coalesce(SUM(CAST(e.LineRevenueAbs AS DECIMAL(28,6))), 0) AS DOUBLE) AS Amount
  FROM a JOIN enrich_sales e ON e.IsReturn AND e.Date BETWEEN a.AlertDate - 7 AND a.AlertDate
  GROUP BY a.AlertDate, e.StockCode
)
SELECT AlertDate, CAST(r AS INTEGER) AS Rank, StockCode, Amount FROM (
  SELECT *, row_number() OVER (PARTITION BY AlertDate ORDER BY Amount DESC, StockCode) AS r FROM amt
) WHERE r <= 5
