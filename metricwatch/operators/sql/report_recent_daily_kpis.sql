-- The last 60 daily KPI rows, numbered from the oldest.
WITH last AS (
  SELECT * FROM daily_kpis
  ORDER BY Date DESC, Sessions DESC NULLS FIRST, Orders DESC, Profit DESC LIMIT 60
)
SELECT CAST(row_number() OVER (ORDER BY Date, Sessions NULLS LAST, Orders, Profit) AS INTEGER) AS Seq, * FROM last
