-- Successive stock counts per code and warehouse with the movements between them.
WITH d AS (
  SELECT StockCode, WarehouseClean, CAST(SnapshotDate AS DATE) AS Date, OnHandQty,
    row_number() OVER (PARTITION BY StockCode, WarehouseClean, CAST(SnapshotDate AS DATE)
      ORDER BY SnapshotDate DESC, OnHandQty DESC) AS n
  FROM clean_inventory WHERE OnHandQty IS NOT NULL
), p AS (
  SELECT StockCode, WarehouseClean, lag(Date) OVER w AS FromDate, Date AS ToDate, lag(OnHandQty) OVER w AS FromQty,
    OnHandQty AS ToQty
  FROM d WHERE n = 1 WINDOW w AS (PARTITION BY StockCode, WarehouseClean ORDER BY Date)
), m AS (
  SELECT p.*,
    CAST(coalesce((SELECT SUM(s.Quantity) FROM clean_sales s
      WHERE s.StockCode = p.StockCode AND s.Quantity > 0 AND s.Date > p.FromDate AND s.Date <= p.ToDate), 0) AS BIGINT) AS UnitsSold,
    CAST(coalesce((SELECT -SUM(s.Quantity) FROM clean_sales s
      WHERE s.StockCode = p.StockCode AND s.Quantity < 0 AND s.Date > p.FromDate AND s.Date <= p.ToDate), 0) AS BIGINT) AS UnitsReturned,
    (SELECT COUNT(*) FROM clean_returns r
      WHERE r.StockCode = p.StockCode AND r.Date > p.FromDate AND r.Date <= p.ToDate) AS RefundClaims
  FROM p WHERE FromDate IS NOT NULL
)
SELECT *, ToQty - FromQty + UnitsSold - UnitsReturned AS Unexplained FROM m
