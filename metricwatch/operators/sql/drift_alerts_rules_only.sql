-- The four z-score rules in one table, numbered by date, Medium before High, detector order, value.
WITH u AS (
  SELECT *, 1 AS d FROM profit_drift_alerts
  UNION ALL SELECT *, 2 FROM conversion_drift_alerts
  UNION ALL SELECT *, 3 FROM refund_spike_alerts
  UNION ALL SELECT *, 4 FROM inventory_drift_alerts
)
SELECT CAST(row_number() OVER (ORDER BY Date, Severity DESC, d, Value NULLS FIRST, ZScore NULLS FIRST, Direction) AS INTEGER) AS Seq,
  Date, KPI, CAST(Value AS DOUBLE) AS Value, CAST(ZScore AS DOUBLE) AS ZScore, Direction, Severity
FROM u
