-- Median selling price per code on the day of each conversion alert and in the seven days before.
WITH a AS (SELECT DISTINCT Date AS AlertDate FROM conversion_drift_alerts),
l AS (
  SELECT a.AlertDate, s.StockCode, s.UnitPrice, s.Quantity, s.Date = a.AlertDate AS Today
  FROM a JOIN clean_sales s ON s.Date BETWEEN a.AlertDate - 7 AND a.AlertDate
  WHERE s.Quantity > 0 AND s.UnitPrice > 0
), m AS (
  SELECT AlertDate, StockCode,
    median(UnitPrice) FILTER (WHERE Today) AS DayPrice, median(UnitPrice) FILTER (WHERE NOT Today) AS PriorPrice,
    SUM(Quantity) FILTER (WHERE Today) AS DayUnits, SUM(Quantity) FILTER (WHERE NOT Today) AS PriorUnits
  FROM l GROUP BY AlertDate, StockCode
)
SELECT AlertDate, StockCode, DayPrice, PriorPrice, (DayPrice - PriorPrice) / PriorPrice * 100 AS ChangePct,
  CAST(DayUnits AS BIGINT) AS DayUnits, CAST(PriorUnits AS BIGINT) AS PriorUnits
FROM m WHERE DayUnits IS NOT NULL AND PriorUnits IS NOT NULL
