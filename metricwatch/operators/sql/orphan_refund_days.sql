-- Days with refund claims but no clean sales line.
SELECT Date, COUNT(*) AS Claims, CAST(coalesce(SUM(CAST(RefundAmount AS DECIMAL(28,6))), 0) AS DOUBLE) AS RefundAmount
FROM clean_returns
WHERE Date NOT IN (SELECT DISTINCT Date FROM clean_sales)
GROUP BY Date
