-- Count, mean, sample deviation, min, interpolated quartiles and max of every numeric daily KPI.
WITH long AS (
  UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE (Date)) AS DOUBLE) FROM daily_kpis)
  ON COLUMNS(*) INTO NAME "Column" VALUE "Value"
)
SELECT "Column", COUNT("Value") AS Count, AVG("Value") AS Mean, stddev_samp("Value") AS Std, MIN("Value") AS Min,
  quantile_cont("Value", 0.25) AS P25, quantile_cont("Value", 0.5) AS P50, quantile_cont("Value", 0.75) AS P75,
  MAX("Value") AS Max
FROM long GROUP BY "Column"
