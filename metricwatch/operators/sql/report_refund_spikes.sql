-- Days whose refund rate exceeds its 7-row mean by more than two deviations, highest first.
SELECT CAST(row_number() OVER (ORDER BY RefundRatePct DESC, Date, RefundAmount) AS INTEGER) AS Rank, Date,
  sign(RefundRatePct) * floor(abs(RefundRatePct) * 100 + 0.5) / 100 AS RefundRatePct,
  sign(RefundRatePct_7d_avg) * floor(abs(RefundRatePct_7d_avg) * 100 + 0.5) / 100 AS Avg7d,
  sign(RefundAmount) * floor(abs(RefundAmount) * 100 + 0.5) / 100 AS RefundAmount
FROM daily_kpis
WHERE RefundRatePct > RefundRatePct_7d_avg + 2 * RefundRatePct_7d_std
