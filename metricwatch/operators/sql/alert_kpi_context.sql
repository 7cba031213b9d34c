-- Each deduplicated alert with its day's KPI values (first daily row in Sessions order) and stock rate.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Date ORDER BY Sessions NULLS LAST, ConversionRate) AS rn FROM daily_kpis
  ) WHERE rn = 1
)
SELECT a.Date AS AlertDate, a.KPI, a.Severity, d.Date IS NOT NULL AS HasKpiRow,
  d.Profit, d.ConversionRate, d.RefundRatePct, d.GrossRevenue, i.InconsistencyRatePct
FROM dedupe_alerts a
LEFT JOIN d ON d.Date = a.Date
LEFT JOIN inventory_daily_kpis i ON i.Date = a.Date
