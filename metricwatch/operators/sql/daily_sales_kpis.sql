-- Sales side of the daily KPIs, one row per sales day (not repeated by traffic rows).
SELECT Date,
  CAST(coalesce(SUM(CAST(LineRevenueAbs AS DECIMAL(28,6))), 0) AS DOUBLE) AS GrossRevenue,
  CAST(coalesce(SUM(CAST(LineRevenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS NetRevenue,
  CAST(coalesce(SUM(CAST(LineCost AS DECIMAL(28,6))), 0) AS DOUBLE) AS TotalCost,
  COUNT(DISTINCT InvoiceNo) AS Orders,
  CAST(coalesce(SUM(CASE WHEN Quantity > 0 THEN Quantity END), 0) AS BIGINT) AS UnitsSold,
  CAST(coalesce(SUM(CASE WHEN Quantity < 0 THEN -Quantity END), 0) AS BIGINT) AS ReturnUnits,
  CAST(SUM(CASE WHEN IsReturn THEN 1 ELSE 0 END) AS BIGINT) AS ReturnRows,
  COUNT(DISTINCT CustomerID) AS UniqueCustomers,
  CAST(coalesce(SUM(CAST(LineRevenue AS DECIMAL(28,6))), 0) AS DOUBLE) - CAST(coalesce(SUM(CAST(LineCost AS DECIMAL(28,6))), 0) AS DOUBLE) AS Profit,
  CASE WHEN SUM(LineRevenueAbs) > 0 THEN
    (CAST(coalesce(SUM(CAST(LineRevenue AS DECIMAL(28,6))), 0) AS DOUBLE) - CAST(coalesce(SUM(CAST(LineCost AS DECIMAL(28,6))), 0) AS DOUBLE))
    / CAST(coalesce(SUM(CAST(LineRevenueAbs AS DECIMAL(28,6))), 0) AS DOUBLE) * 100 END AS ProfitMarginPct
FROM enrich_sales GROUP BY Date
