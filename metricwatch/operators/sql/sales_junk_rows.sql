-- Raw invoice lines that sales cleaning drops, with the rule that dropped each.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
  CASE WHEN UnitPrice IS NULL THEN 'missing_price'
       WHEN UnitPrice < 0 THEN 'negative_price'
       ELSE 'zero_price_and_quantity' END AS Reason
FROM invoice_lines
WHERE UnitPrice IS NULL OR UnitPrice < 0 OR coalesce(UnitPrice = 0 AND Quantity = 0, false)
