-- Daily KPIs: sales-side sums and distinct counts, refunds, traffic (forward-filled in date order),
-- profit, margin, conversion, refund rate and 7-row rolling baselines (at least 3 values).
WITH s AS (
  SELECT Date,
    CAST(coalesce(SUM(CAST(LineRevenueAbs AS DECIMAL(28,6))), 0) AS DOUBLE) AS GrossRevenue,
    CAST(coalesce(SUM(CAST(LineRevenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS NetRevenue,
    CAST(coalesce(SUM(CAST(LineCost AS DECIMAL(28,6))), 0) AS DOUBLE) AS TotalCost,
    COUNT(DISTINCT InvoiceNo) AS Orders,
    CAST(coalesce(SUM(CASE WHEN Quantity > 0 THEN Quantity END), 0) AS BIGINT) AS UnitsSold,
    CAST(coalesce(SUM(CASE WHEN Quantity < 0 THEN -Quantity END), 0) AS BIGINT) AS ReturnUnits,
    CAST(SUM(CASE WHEN IsReturn THEN 1 ELSE 0 END) AS BIGINT) AS ReturnRows,
    COUNT(DISTINCT CustomerID) AS UniqueCustomers
  FROM enrich_sales GROUP BY Date
), r AS (
  SELECT Date, CAST(coalesce(SUM(CAST(RefundAmount AS DECIMAL(28,6))), 0) AS DOUBLE) AS RefundAmount
  FROM clean_returns GROUP BY Date
), j AS (
  SELECT s.*, coalesce(r.RefundAmount, 0.0) AS RefundAmount, cs.Sessions AS SessionsRaw
  FROM s LEFT JOIN r ON s.Date = r.Date LEFT JOIN clean_sessions cs ON s.Date = cs.Date
), f AS (
  SELECT *,
    coalesce(last_value(SessionsRaw IGNORE NULLS) OVER (ORDER BY Date, SessionsRaw NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), Orders * 40.0) AS Sessions
  FROM j
), k AS (
  SELECT Date, GrossRevenue, NetRevenue, TotalCost, Orders, UnitsSold, ReturnUnits, ReturnRows, UniqueCustomers,
    RefundAmount,
    NetRevenue - TotalCost AS Profit,
    CASE WHEN GrossRevenue > 0 THEN (NetRevenue - TotalCost) / GrossRevenue * 100 END AS ProfitMarginPct,
    Sessions,
    CASE WHEN Sessions <> 0 THEN Orders / Sessions * 100 END AS ConversionRate,
    CASE WHEN GrossRevenue > 0 THEN RefundAmount / GrossRevenue * 100 ELSE 0.0 END AS RefundRatePct
  FROM f
)
SELECT *,
  CASE WHEN count(Profit) OVER w >= 3 THEN avg(Profit) OVER w END AS Profit_7d_avg,
  CASE WHEN count(Profit) OVER w >= 3 THEN stddev_samp(Profit) OVER w END AS Profit_7d_std,
  CASE WHEN count(ConversionRate) OVER w >= 3 THEN avg(ConversionRate) OVER w END AS ConversionRate_7d_avg,
  CASE WHEN count(ConversionRate) OVER w >= 3 THEN stddev_samp(ConversionRate) OVER w END AS ConversionRate_7d_std,
  CASE WHEN count(RefundRatePct) OVER w >= 3 THEN avg(RefundRatePct) OVER w END AS RefundRatePct_7d_avg,
  CASE WHEN count(RefundRatePct) OVER w >= 3 THEN stddev_samp(RefundRatePct) OVER w END AS RefundRatePct_7d_std,
  CASE WHEN count(GrossRevenue) OVER w >= 3 THEN avg(GrossRevenue) OVER w END AS GrossRevenue_7d_avg,
  CASE WHEN count(GrossRevenue) OVER w >= 3 THEN stddev_samp(GrossRevenue) OVER w END AS GrossRevenue_7d_std
FROM k
WINDOW w AS (ORDER BY Date, Sessions ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
