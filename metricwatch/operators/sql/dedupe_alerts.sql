-- One alert per date and KPI: the first High row by Seq, else the first row.
SELECT Date, KPI, Value, ZScore, Direction, Severity FROM (
  SELECT *, row_number() OVER (PARTITION BY Date, KPI ORDER BY (Severity = 'High') DESC, Seq) AS rn
  FROM drift_alerts_rules_only
) WHERE rn = 1
