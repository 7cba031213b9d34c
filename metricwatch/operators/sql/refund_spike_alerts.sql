-- Rolling z-score rule: RefundRate alerts from RefundRatePct over the current and 13 preceding rows.
WITH z AS (
  SELECT Date, RefundRatePct AS v, RefundRatePct_7d_avg AS m,
    CASE WHEN count(RefundRatePct) OVER w >= 7 AND stddev_samp(RefundRatePct) OVER w <> 0
      THEN (RefundRatePct - avg(RefundRatePct) OVER w) / stddev_samp(RefundRatePct) OVER w END AS z
  FROM daily_kpis
  WINDOW w AS (ORDER BY Date, Sessions ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT Date, 'RefundRate' AS KPI, round_even(v, 2) AS Value, round_even(z, 2) AS ZScore,
  'Spike' AS Direction,
  CASE WHEN abs(z) > 3.0 THEN 'High' ELSE 'Medium' END AS Severity
FROM z
WHERE abs(z) > 2.2 AND v > m
