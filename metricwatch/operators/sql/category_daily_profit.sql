-- Profit per cleaned category and day, with its share of the day's profit.
WITH c AS (
  SELECT CategoryClean, Date,
    CAST(coalesce(SUM(CAST(LineRevenueAbs AS DECIMAL(28,6))), 0) AS DOUBLE) AS GrossRevenue,
    CAST(coalesce(SUM(CAST(LineRevenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS NetRevenue,
    CAST(coalesce(SUM(CAST(LineCost AS DECIMAL(28,6))), 0) AS DOUBLE) AS TotalCost,
    coalesce(SUM(CAST(LineRevenue AS DECIMAL(28,6))), 0) - coalesce(SUM(CAST(LineCost AS DECIMAL(28,6))), 0) AS p
  FROM enrich_sales GROUP BY CategoryClean, Date
)
SELECT CategoryClean, Date, GrossRevenue, NetRevenue, TotalCost, NetRevenue - TotalCost AS Profit,
  CASE WHEN SUM(p) OVER (PARTITION BY Date) <> 0 THEN CAST(p AS DOUBLE) / CAST(SUM(p) OVER (PARTITION BY Date) AS DOUBLE) END AS ProfitShare
FROM c
