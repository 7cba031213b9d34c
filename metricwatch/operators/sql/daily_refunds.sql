-- Refunded pounds and claims per booking day, days without sales included.
SELECT Date, CAST(coalesce(SUM(CAST(RefundAmount AS DECIMAL(28,6))), 0) AS DOUBLE) AS RefundAmount, COUNT(*) AS Claims
FROM clean_returns GROUP BY Date
