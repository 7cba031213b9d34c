-- One-row quality profile of clean stock counts.
SELECT COUNT(*) AS Snapshots,
  CAST(SUM(CASE WHEN IsNegativeStock THEN 1 ELSE 0 END) AS BIGINT) AS NegativeStockRows,
  CAST(SUM(CASE WHEN IsMissingQty THEN 1 ELSE 0 END) AS BIGINT) AS MissingQtyRows,
  COUNT(DISTINCT Warehouse) AS RawWarehouses
FROM clean_inventory
