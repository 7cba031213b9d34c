-- Hourly event counts per event type with trailing 14-row z-scores (at least 7 rows).
WITH h AS (
  SELECT event_type, date_trunc('hour', ts) AS Hour, COUNT(*) AS Events
  FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL
  GROUP BY event_type, date_trunc('hour', ts)
), s AS (
  SELECT *,
    CASE WHEN count(*) OVER w >= 7 THEN avg(Events) OVER w END AS Mean,
    CASE WHEN count(*) OVER w >= 7 THEN stddev_samp(Events) OVER w END AS Std
  FROM h WINDOW w AS (PARTITION BY event_type ORDER BY Hour ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT event_type, Hour, Events, Mean, Std,
  CASE WHEN Std <> 0 THEN (Events - Mean) / Std END AS ZScore,
  coalesce(abs(CASE WHEN Std <> 0 THEN (Events - Mean) / Std END) > 2.5, false) AS Flag
FROM s
