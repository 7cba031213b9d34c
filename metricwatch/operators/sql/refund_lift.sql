-- Refunds of the 8 days up to each profit alert against the 14 days before, lift and clamped score.
WITH a AS (SELECT DISTINCT Date AS AlertDate FROM dedupe_alerts WHERE KPI = 'Profit'),
s AS (
  SELECT a.AlertDate,
    CAST(coalesce(SUM(CASE WHEN r.Date BETWEEN a.AlertDate - 7 AND a.AlertDate THEN CAST(r.RefundAmount AS DECIMAL(28,6)) END), 0) AS DOUBLE) AS RecentRefunds,
    CAST(coalesce(SUM(CASE WHEN r.Date BETWEEN a.AlertDate - 21 AND a.AlertDate - 8 THEN CAST(r.RefundAmount AS DECIMAL(28,6)) END), 0) AS DOUBLE) AS BaselineRefunds
  FROM a LEFT JOIN clean_returns r ON r.Date BETWEEN a.AlertDate - 21 AND a.AlertDate
  GROUP BY a.AlertDate
), l AS (
  SELECT *, CASE WHEN BaselineRefunds > 0 THEN (RecentRefunds - BaselineRefunds) / BaselineRefunds
                 WHEN RecentRefunds > 0 THEN 1.0 ELSE 0.0 END AS Lift
  FROM s
)
SELECT AlertDate, RecentRefunds, BaselineRefunds, Lift, least(0.95, greatest(0.1, abs(Lift) * 0.6 + 0.2)) AS Score FROM l
