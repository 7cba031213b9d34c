-- Supplier revenue z-score alerts over each supplier's weekly series.
WITH z AS (
  SELECT SupplierClean, YearWeek, Revenue AS v,
    CASE WHEN count(Revenue) OVER w7 >= 3 THEN avg(Revenue) OVER w7 END AS m,
    CASE WHEN count(Revenue) OVER w >= 7 AND stddev_samp(Revenue) OVER w <> 0
      THEN (Revenue - avg(Revenue) OVER w) / stddev_samp(Revenue) OVER w END AS z
  FROM supplier_weekly_kpis
  WINDOW w AS (PARTITION BY SupplierClean ORDER BY YearWeek ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY SupplierClean ORDER BY YearWeek ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT SupplierClean, YearWeek, 'SupplierRevenue' AS KPI, round_even(v, 2) AS Value, round_even(z, 2) AS ZScore,
  CASE WHEN v < m THEN 'Drop' ELSE 'Spike' END AS Direction,
  CASE WHEN abs(z) > 3.5 THEN 'High' ELSE 'Medium' END AS Severity
FROM z WHERE abs(z) > 2.5
