-- Daily profit of the 8 days up to each profit alert minus that of the 14 days before, per country, supplier,
-- category and code, with each one's part in the whole change.
WITH a AS (SELECT DISTINCT Date AS AlertDate FROM profit_drift_alerts),
l AS (
  SELECT a.AlertDate, s.*, s.Date >= a.AlertDate - 7 AS Recent
  FROM a JOIN enrich_sales s ON s.Date BETWEEN a.AlertDate - 21 AND a.AlertDate
), m AS (
  SELECT AlertDate, Recent, 'Country' AS Dimension, Country AS Member, LineRevenue, LineCost FROM l
  UNION ALL SELECT AlertDate, Recent, 'SupplierClean', SupplierClean, LineRevenue, LineCost FROM l
  UNION ALL SELECT AlertDate, Recent, 'CategoryClean', CategoryClean, LineRevenue, LineCost FROM l
  UNION ALL SELECT AlertDate, Recent, 'StockCode', StockCode, LineRevenue, LineCost FROM l
), p AS (
  SELECT AlertDate, Dimension, Member,
    coalesce(SUM(CAST(LineRevenue AS DECIMAL(28,6))) FILTER (WHERE Recent), 0)
      - coalesce(SUM(CAST(LineCost AS DECIMAL(28,6))) FILTER (WHERE Recent), 0) AS r,
    coalesce(SUM(CAST(LineRevenue AS DECIMAL(28,6))) FILTER (WHERE NOT Recent), 0)
      - coalesce(SUM(CAST(LineCost AS DECIMAL(28,6))) FILTER (WHERE NOT Recent), 0) AS b
  FROM m GROUP BY AlertDate, Dimension, Member
), c AS (SELECT *, r * 14 - b * 8 AS x FROM p)
SELECT AlertDate, Dimension, Member, CAST(r AS DOUBLE) / 8 AS RecentProfit, CAST(b AS DOUBLE) / 14 AS BaselineProfit,
  CAST(x AS DOUBLE) / 112 AS Change,
  CASE WHEN SUM(x) OVER w <> 0 THEN CAST(x AS DOUBLE) / CAST(SUM(x) OVER w AS DOUBLE) END AS Contribution,
  row_number() OVER (PARTITION BY AlertDate, Dimension ORDER BY abs(x) DESC, Member NULLS FIRST) AS Rank
FROM c WINDOW w AS (PARTITION BY AlertDate, Dimension)
