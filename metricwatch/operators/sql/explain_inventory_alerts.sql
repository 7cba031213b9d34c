-- Three fixed prior causes of every stock-inconsistency alert.
WITH a AS (SELECT Date AS AlertDate, KPI, Severity FROM dedupe_alerts WHERE KPI = 'InventoryInconsistency'),
c AS (
  SELECT a.*, 1 AS Rank, 'count_or_sync_failure' AS CauseCode, 0.55 AS Probability FROM a
  UNION ALL SELECT a.*, 2, 'unrecorded_returns', 0.30 FROM a
  UNION ALL SELECT a.*, 3, 'shrinkage', 0.15 FROM a
)
SELECT AlertDate, KPI, Severity, CAST(Rank AS INTEGER) AS Rank, CauseCode, CAST(Probability AS DOUBLE) AS Score,
  CAST(Probability AS DOUBLE) AS Probability, CAST(NULL AS DOUBLE) AS EvidenceNumber, CAST(NULL AS DOUBLE) AS EvidenceBaseline,
  CAST(NULL AS BIGINT) AS EvidenceCount, CAST(NULL AS VARCHAR) AS EvidenceText
FROM c
