-- Returned units by the purchase they take back, the latest one still open. With the running balance of a customer and
-- code as height, purchases and returns take turns at every height, so each return undoes what passed there before it.
WITH t AS (
  SELECT CustomerID, StockCode, InvoiceDate, Date, Quantity < 0 AS Back, SUM(Quantity) AS q FROM clean_sales
  WHERE CustomerID IS NOT NULL AND (Quantity < 0 OR Quantity > 0 AND NOT IsReturn) GROUP BY ALL
), s AS (
  SELECT *, SUM(q) OVER (PARTITION BY CustomerID, StockCode ORDER BY InvoiceDate, Back) AS top FROM t
), e AS (SELECT *, least(top, top - q) AS low, greatest(top, top - q) AS high FROM s),
cuts AS (SELECT DISTINCT CustomerID, StockCode, unnest([low, high]) AS cut FROM e),
bands AS (SELECT *, lead(cut) OVER (PARTITION BY CustomerID, StockCode ORDER BY cut) AS next FROM cuts),
x AS (
  SELECT e.*, next - cut AS n,
    lag(Date) OVER (PARTITION BY e.CustomerID, e.StockCode, cut ORDER BY InvoiceDate, Back) AS PurchaseDate
  FROM e JOIN bands b ON e.CustomerID = b.CustomerID AND e.StockCode IS NOT DISTINCT FROM b.StockCode AND cut >= low AND next <= high
)
SELECT CustomerID, StockCode, PurchaseDate, Date AS ReturnDate, CAST(SUM(n) AS BIGINT) AS Units, Date - PurchaseDate AS DaysKept
FROM x WHERE Back GROUP BY ALL
