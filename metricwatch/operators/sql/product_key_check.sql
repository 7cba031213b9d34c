-- Cleaned SKUs on more than one product row, with their number of distinct cleaned rows.
SELECT StockCode, COUNT(*) AS Rows,
  COUNT(DISTINCT (StockCode, Description, Supplier, CostPrice, UnitPrice_median, LeadTimeDays, Category, SupplierClean, CategoryClean)) AS DistinctRows
FROM clean_products GROUP BY StockCode HAVING COUNT(*) > 1
