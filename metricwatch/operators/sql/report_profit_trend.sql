-- Daily profit, margin, gross revenue and refunds rounded half away from zero, in date order.
SELECT CAST(row_number() OVER (ORDER BY Date, Sessions NULLS LAST, Orders, Profit) AS INTEGER) AS Seq, Date,
  sign(Profit) * floor(abs(Profit) * 100 + 0.5) / 100 AS Profit,
  sign(ProfitMarginPct) * floor(abs(ProfitMarginPct) * 100 + 0.5) / 100 AS MarginPct,
  sign(GrossRevenue) * floor(abs(GrossRevenue) * 100 + 0.5) / 100 AS GrossRevenue,
  sign(RefundAmount) * floor(abs(RefundAmount) * 100 + 0.5) / 100 AS Refunds
FROM daily_kpis
