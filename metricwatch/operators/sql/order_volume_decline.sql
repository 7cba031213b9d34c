-- Distinct invoices of the 8 days up to each profit alert against half the 14 days before.
WITH a AS (SELECT DISTINCT Date AS AlertDate FROM dedupe_alerts WHERE KPI = 'Profit'),
c AS (
  SELECT a.AlertDate,
    COUNT(DISTINCT CASE WHEN s.Date BETWEEN a.AlertDate - 7 AND a.AlertDate THEN s.InvoiceNo END) AS RecentInvoices,
    COUNT(DISTINCT CASE WHEN s.Date BETWEEN a.AlertDate - 21 AND a.AlertDate - 8 THEN s.InvoiceNo END) AS BaselineInvoices
  FROM a LEFT JOIN clean_sales s ON s.Date BETWEEN a.AlertDate - 21 AND a.AlertDate
  GROUP BY a.AlertDate
)
SELECT AlertDate, RecentInvoices, BaselineInvoices,
  (BaselineInvoices / 2 > 0 AND RecentInvoices < 0.8 * BaselineInvoices / 2) AS Declining
FROM c
