-- Profit z-score rule run separately on each country's daily series.
WITH z AS (
  SELECT Country, Date, Profit AS v, Profit_7d_avg AS m,
    CASE WHEN count(Profit) OVER w >= 7 AND stddev_samp(Profit) OVER w <> 0
      THEN (Profit - avg(Profit) OVER w) / stddev_samp(Profit) OVER w END AS z
  FROM country_daily_kpis
  WINDOW w AS (PARTITION BY Country ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT Country, Date, 'Profit' AS KPI, round_even(v, 2) AS Value, round_even(z, 2) AS ZScore,
  CASE WHEN v < m THEN 'Drop' ELSE 'Spike' END AS Direction,
  CASE WHEN abs(z) > 3.5 THEN 'High' ELSE 'Medium' END AS Severity
FROM z WHERE abs(z) > 2.5
