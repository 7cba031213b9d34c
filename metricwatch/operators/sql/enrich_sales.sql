-- Clean sales left-joined to clean products on the cleaned code, with line cost and line profit.
SELECT s.*,
  coalesce(p.CostPrice, s.UnitPrice * 0.55) AS CostPrice,
  p.SupplierClean,
  p.CategoryClean,
  s.QuantityAbs * coalesce(p.CostPrice, s.UnitPrice * 0.55) AS LineCost,
  s.LineRevenue - s.Quantity * coalesce(p.CostPrice, s.UnitPrice * 0.55) AS LineProfit
FROM clean_sales s
LEFT JOIN (SELECT StockCode, CostPrice, SupplierClean, CategoryClean FROM clean_products) p
  ON s.StockCode = p.StockCode
