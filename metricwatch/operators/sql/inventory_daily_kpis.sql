-- Daily stock-consistency KPIs per calendar day of the snapshot.
SELECT CAST(SnapshotDate AS DATE) AS Date,
  COUNT(*) AS Snapshots,
  CAST(SUM(CASE WHEN IsNegativeStock THEN 1 ELSE 0 END) AS BIGINT) AS NegativeStockCount,
  CAST(SUM(CASE WHEN IsMissingQty THEN 1 ELSE 0 END) AS BIGINT) AS MissingQtyCount,
  CAST(coalesce(SUM(CAST(OnHandQty AS DECIMAL(28,6))), 0) AS DOUBLE) AS TotalOnHand,
  (SUM(CASE WHEN IsNegativeStock THEN 1 ELSE 0 END) + SUM(CASE WHEN IsMissingQty THEN 1 ELSE 0 END)) / COUNT(*) * 100 AS InconsistencyRatePct
FROM clean_inventory
GROUP BY CAST(SnapshotDate AS DATE)
