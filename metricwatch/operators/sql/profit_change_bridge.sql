-- The change in daily profit behind each profit alert as volume, mix, price, cost, range and returns.
WITH a AS (SELECT DISTINCT Date AS AlertDate FROM profit_drift_alerts),
l AS (
  SELECT AlertDate, StockCode, Quantity, CASE WHEN s.Date >= AlertDate - 7 THEN 1 ELSE 0 END AS Recent,
    coalesce(LineRevenue, 0) AS r, coalesce(LineCost, 0) AS c
  FROM a JOIN enrich_sales s ON s.Date BETWEEN AlertDate - 21 AND AlertDate
), p AS (
  SELECT AlertDate, StockCode, Recent, SUM(Quantity) AS q, SUM(r) AS r, SUM(c) AS c FROM l WHERE Quantity > 0 GROUP BY ALL
), m AS (
  SELECT coalesce(x.AlertDate, y.AlertDate) AS AlertDate, x.q / 8 AS qr, y.q / 14 AS qb, x.r / x.q AS ur, y.r / y.q AS ub,
    x.c / x.q AS cr, y.c / y.q AS cb, x.q IS NOT NULL AND y.q IS NOT NULL AS Shared,
    coalesce(x.r - x.c, 0) / 8 - coalesce(y.r - y.c, 0) / 14 AS d
  FROM (FROM p WHERE Recent = 1) x FULL JOIN (FROM p WHERE Recent = 0) y
    ON x.AlertDate = y.AlertDate AND x.StockCode IS NOT DISTINCT FROM y.StockCode
), g AS (
  SELECT AlertDate, SUM(qr) FILTER (WHERE Shared) / SUM(qb) FILTER (WHERE Shared) AS k, SUM(qb * (ub - cb)) FILTER (WHERE Shared) AS pb,
    SUM(qr * (ub - cb)) FILTER (WHERE Shared) AS pm, SUM(qr * (ur - ub)) FILTER (WHERE Shared) AS Price,
    SUM(qr * (cb - cr)) FILTER (WHERE Shared) AS Cost, SUM(d) FILTER (WHERE NOT Shared) AS Range
  FROM m GROUP BY AlertDate
), w AS (
  SELECT AlertDate, SUM((r - c) * CASE Recent WHEN 1 THEN 1 / 8 ELSE -1 / 14 END) AS Change,
    SUM((r - c) * CASE Recent WHEN 1 THEN 1 / 8 ELSE -1 / 14 END) FILTER (WHERE Quantity < 0) AS Returns
  FROM l GROUP BY AlertDate
)
SELECT AlertDate, Change, coalesce((k - 1) * pb, 0) AS Volume, coalesce(pm - k * pb, 0) AS Mix, coalesce(Price, 0) AS Price,
  coalesce(Cost, 0) AS Cost, coalesce(Range, 0) AS Range, coalesce(Returns, 0) AS Returns
FROM w LEFT JOIN g USING (AlertDate)
