-- Long-form chart points, marked when their KPI alerted that day.
WITH p AS (
  SELECT 'Profit' AS Series, Date, Profit AS Value, 'Profit' AS k FROM daily_kpis
  UNION ALL SELECT 'Profit_7d_avg', Date, Profit_7d_avg, NULL FROM daily_kpis
  UNION ALL SELECT 'ConversionRate', Date, ConversionRate, 'ConversionRate' FROM daily_kpis
  UNION ALL SELECT 'RefundRatePct', Date, RefundRatePct, 'RefundRate' FROM daily_kpis
  UNION ALL SELECT 'InventoryInconsistency', Date, InconsistencyRatePct, 'InventoryInconsistency' FROM inventory_daily_kpis
)
SELECT Series, Date, Value,
  EXISTS (SELECT 1 FROM drift_alerts_rules_only a WHERE a.Date = p.Date AND a.KPI = p.k) AS IsAlert
FROM p
