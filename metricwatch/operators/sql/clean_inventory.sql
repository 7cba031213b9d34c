-- Clean stock counts: normalised code, warehouse aliases (mapped before any stripping), parsed quantity, flags.
WITH parsed AS (
  SELECT *,
    try_cast(regexp_replace(OnHandQty, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS q
  FROM stock_snapshots
)
SELECT
  SnapshotDate,
  upper(regexp_replace(StockCode, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS StockCode,
  Warehouse,
  CASE WHEN isnan(q) THEN NULL ELSE q END AS OnHandQty,
  CASE Warehouse
    WHEN 'WH-London ' THEN 'WH-London'
    WHEN 'WH_London' THEN 'WH-London'
    WHEN 'Main' THEN 'WH-London'
    WHEN 'Warehouse North' THEN 'WH-North'
    ELSE coalesce(Warehouse, 'UNKNOWN') END AS WarehouseClean,
  coalesce(CASE WHEN isnan(q) THEN NULL ELSE q END < 0, false) AS IsNegativeStock,
  (CASE WHEN isnan(q) THEN NULL ELSE q END) IS NULL AS IsMissingQty
FROM parsed
