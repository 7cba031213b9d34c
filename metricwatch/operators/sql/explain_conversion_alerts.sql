-- Four fixed prior causes of each conversion alert with the day's rate, or one insufficient-data row.
WITH a AS (SELECT Date AS AlertDate, KPI, Severity FROM dedupe_alerts WHERE KPI = 'ConversionRate'),
d AS (
  SELECT Date, ConversionRate, ConversionRate_7d_avg FROM (
    SELECT *, row_number() OVER (PARTITION BY Date ORDER BY Sessions NULLS LAST, ConversionRate) AS rn FROM daily_kpis
  ) WHERE rn = 1
),
c AS (
  SELECT a.*, 1 AS Rank, 'traffic_mix' AS CauseCode, 0.4 AS Score, d.ConversionRate AS EvidenceNumber,
    d.ConversionRate_7d_avg AS EvidenceBaseline, CAST(NULL AS VARCHAR) AS EvidenceText
  FROM a JOIN d ON d.Date = a.AlertDate
  UNION ALL SELECT a.*, 2, 'checkout_friction', 0.3, NULL, NULL, NULL FROM a JOIN d ON d.Date = a.AlertDate
  UNION ALL SELECT a.*, 3, 'pricing', 0.2, NULL, NULL, NULL FROM a JOIN d ON d.Date = a.AlertDate
  UNION ALL SELECT a.*, 4, 'seasonality', 0.1, NULL, NULL, dayname(a.AlertDate) FROM a JOIN d ON d.Date = a.AlertDate
  UNION ALL SELECT a.*, 1, 'insufficient_data', 1.0, NULL, NULL, NULL FROM a WHERE a.AlertDate NOT IN (SELECT Date FROM d)
)
SELECT AlertDate, KPI, Severity, CAST(Rank AS INTEGER) AS Rank, CauseCode, CAST(Score AS DOUBLE) AS Score,
  CAST(Score AS DOUBLE) AS Probability, CAST(EvidenceNumber AS DOUBLE) AS EvidenceNumber,
  CAST(EvidenceBaseline AS DOUBLE) AS EvidenceBaseline, CAST(NULL AS BIGINT) AS EvidenceCount, EvidenceText
FROM c
