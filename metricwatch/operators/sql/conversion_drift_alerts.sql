-- Rolling z-score rule: ConversionRate alerts from ConversionRate over the current and 13 preceding rows.
WITH z AS (
  SELECT Date, ConversionRate AS v, ConversionRate_7d_avg AS m,
    CASE WHEN count(ConversionRate) OVER w >= 7 AND stddev_samp(ConversionRate) OVER w <> 0
      THEN (ConversionRate - avg(ConversionRate) OVER w) / stddev_samp(ConversionRate) OVER w END AS z
  FROM daily_kpis
  WINDOW w AS (ORDER BY Date, Sessions ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT Date, 'ConversionRate' AS KPI, round_even(v, 3) AS Value, round_even(z, 2) AS ZScore,
  CASE WHEN v < m THEN 'Drop' ELSE 'Spike' END AS Direction,
  CASE WHEN abs(z) > 3.0 THEN 'High' ELSE 'Medium' END AS Severity
FROM z
WHERE abs(z) > 2.0 
