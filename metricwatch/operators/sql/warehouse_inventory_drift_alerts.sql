-- Inventory z-score rule run separately on each warehouse's daily series.
WITH z AS (
  SELECT WarehouseClean, Date, InconsistencyRatePct AS v,
    CASE WHEN count(InconsistencyRatePct) OVER w >= 7 AND stddev_samp(InconsistencyRatePct) OVER w <> 0
      THEN (InconsistencyRatePct - avg(InconsistencyRatePct) OVER w) / stddev_samp(InconsistencyRatePct) OVER w END AS z
  FROM warehouse_inventory_kpis
  WINDOW w AS (PARTITION BY WarehouseClean ORDER BY Date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT WarehouseClean, Date, 'InventoryInconsistency' AS KPI, round_even(v, 2) AS Value, round_even(z, 2) AS ZScore,
  'Spike' AS Direction, 'Medium' AS Severity
FROM z WHERE abs(z) > 2.0
