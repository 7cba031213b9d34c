-- Clean product list: normalised code and description, supplier and category aliases, repaired cost
-- and lead time (missing lead times take the median of the known ones).
SELECT
  upper(regexp_replace(StockCode, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS StockCode,
  upper(regexp_replace(coalesce(Description, 'UNKNOWN'), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS Description,
  Supplier,
  coalesce(abs(CostPrice), UnitPrice_median * 0.55) AS CostPrice,
  UnitPrice_median,
  coalesce(LeadTimeDays, (SELECT median(LeadTimeDays) FROM products)) AS LeadTimeDays,
  Category,
  regexp_replace(
    CASE Supplier
      WHEN 'ACME SUPPLIES' THEN 'Acme Supplies Ltd'
      WHEN 'acme-supplies' THEN 'Acme Supplies Ltd'
      WHEN 'Global Trade Co.' THEN 'GlobalTrade Co'
      WHEN 'PACIFIC IMPORTERS LLC' THEN 'Pacific Importers'
      WHEN 'Euro Parts' THEN 'EuroParts GmbH'
      WHEN 'Unknown Vendor' THEN 'UNKNOWN'
      ELSE coalesce(Supplier, 'UNKNOWN') END,
    '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS SupplierClean,
  CASE Category
    WHEN 'home decor' THEN 'Home Decor'
    WHEN 'LIGHTING' THEN 'Lighting'
    WHEN 'Unknown' THEN 'Other'
    ELSE coalesce(Category, 'Other') END AS CategoryClean
FROM products
