-- Refund claims without a returned sale line of the same code on the day or in the 11 days before.
SELECT r.* FROM clean_returns r
WHERE NOT EXISTS (
  SELECT 1 FROM clean_sales s
  WHERE s.IsReturn AND s.StockCode = r.StockCode AND s.Date BETWEEN r.Date - 11 AND r.Date
)
