-- Conversion rate against its 7-row mean and the percentage gap, for days with a baseline.
WITH d AS (
  SELECT *, CASE WHEN ConversionRate_7d_avg <> 0
    THEN (ConversionRate - ConversionRate_7d_avg) / ConversionRate_7d_avg * 100 END AS gap
  FROM daily_kpis WHERE ConversionRate_7d_avg IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY Date, Sessions NULLS LAST, Orders, Profit) AS INTEGER) AS Seq, Date,
  sign(ConversionRate) * floor(abs(ConversionRate) * 1000 + 0.5) / 1000 AS ConversionRate,
  sign(ConversionRate_7d_avg) * floor(abs(ConversionRate_7d_avg) * 1000 + 0.5) / 1000 AS Avg7d,
  sign(gap) * floor(abs(gap) * 10 + 0.5) / 10 AS PctVs7d
FROM d
