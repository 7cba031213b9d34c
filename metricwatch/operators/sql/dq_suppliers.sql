-- Product rows per cleaned supplier.
SELECT SupplierClean, COUNT(*) AS SKU_Count FROM clean_products GROUP BY SupplierClean
