-- Monthly orders, revenue and returns of guests and of known customers.
WITH g AS (
  SELECT YearMonth, CustomerID IS NULL AS Guest, COUNT(DISTINCT InvoiceNo) AS Orders,
    coalesce(SUM(CAST(LineRevenueAbs AS DECIMAL(28,6))), 0) AS x,
    CAST(coalesce(SUM(CAST(LineRevenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS NetRevenue,
    COUNT(*) FILTER (WHERE IsReturn) AS ReturnRows
  FROM clean_sales GROUP BY ALL
)
SELECT YearMonth, Guest, Orders, CAST(x AS DOUBLE) AS GrossRevenue, NetRevenue, ReturnRows,
  CASE WHEN SUM(x) OVER w <> 0 THEN CAST(x AS DOUBLE) / CAST(SUM(x) OVER w AS DOUBLE) * 100 END AS RevenueSharePct
FROM g WINDOW w AS (PARTITION BY YearMonth)
