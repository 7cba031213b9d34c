-- Rolling z-score rule: InventoryInconsistency alerts from InconsistencyRatePct over the current and 9 preceding rows.
WITH z AS (
  SELECT Date, InconsistencyRatePct AS v, NULL AS m,
    CASE WHEN count(InconsistencyRatePct) OVER w >= 7 AND stddev_samp(InconsistencyRatePct) OVER w <> 0
      THEN (InconsistencyRatePct - avg(InconsistencyRatePct) OVER w) / stddev_samp(InconsistencyRatePct) OVER w END AS z
  FROM inventory_daily_kpis
  WINDOW w AS (ORDER BY Date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT Date, 'InventoryInconsistency' AS KPI, round_even(v, 2) AS Value, round_even(z, 2) AS ZScore,
  'Spike' AS Direction,
  'Medium' AS Severity
FROM z
WHERE abs(z) > 2.0 
