-- Exact distinct customers per day, week and month.
SELECT 'day' AS PeriodType, strftime(Date, '%Y-%m-%d') AS Period, COUNT(DISTINCT CustomerID) AS UniqueCustomers FROM clean_sales GROUP BY ALL
UNION ALL SELECT 'week', YearWeek, COUNT(DISTINCT CustomerID) FROM clean_sales GROUP BY ALL
UNION ALL SELECT 'month', YearMonth, COUNT(DISTINCT CustomerID) FROM clean_sales GROUP BY ALL
