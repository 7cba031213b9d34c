-- Sales-side daily KPIs per country with per-country 7-row baselines.
WITH s AS (
  SELECT Country, Date,
    CAST(coalesce(SUM(CAST(LineRevenueAbs AS DECIMAL(28,6))), 0) AS DOUBLE) AS GrossRevenue,
    CAST(coalesce(SUM(CAST(LineRevenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS NetRevenue,
    CAST(coalesce(SUM(CAST(LineCost AS DECIMAL(28,6))), 0) AS DOUBLE) AS TotalCost,
    COUNT(DISTINCT InvoiceNo) AS Orders,
    CAST(coalesce(SUM(CASE WHEN Quantity > 0 THEN Quantity END), 0) AS BIGINT) AS UnitsSold,
    CAST(coalesce(SUM(CASE WHEN Quantity < 0 THEN -Quantity END), 0) AS BIGINT) AS ReturnUnits,
    CAST(SUM(CASE WHEN IsReturn THEN 1 ELSE 0 END) AS BIGINT) AS ReturnRows,
    COUNT(DISTINCT CustomerID) AS UniqueCustomers
  FROM enrich_sales WHERE Country IS NOT NULL GROUP BY Country, Date
), k AS (
  SELECT *, NetRevenue - TotalCost AS Profit,
    CASE WHEN GrossRevenue > 0 THEN (NetRevenue - TotalCost) / GrossRevenue * 100 END AS ProfitMarginPct
  FROM s
)
SELECT *,
  CASE WHEN count(Profit) OVER w >= 3 THEN avg(Profit) OVER w END AS Profit_7d_avg,
  CASE WHEN count(Profit) OVER w >= 3 THEN stddev_samp(Profit) OVER w END AS Profit_7d_std,
  CASE WHEN count(GrossRevenue) OVER w >= 3 THEN avg(GrossRevenue) OVER w END AS GrossRevenue_7d_avg,
  CASE WHEN count(GrossRevenue) OVER w >= 3 THEN stddev_samp(GrossRevenue) OVER w END AS GrossRevenue_7d_std
FROM k
WINDOW w AS (PARTITION BY Country ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
