-- Top three return reasons by share and the most refunded SKU in the 4 days up to each refund alert.
WITH a AS (SELECT Date AS AlertDate, KPI, Severity FROM dedupe_alerts WHERE KPI = 'RefundRate'),
w AS (SELECT a.*, r.* EXCLUDE (Date) FROM a JOIN clean_returns r ON r.Date BETWEEN a.AlertDate - 3 AND a.AlertDate),
reasons AS (
  SELECT AlertDate, KPI, Severity, ReturnReasonClean, COUNT(*) AS n,
    SUM(COUNT(*)) OVER (PARTITION BY AlertDate, KPI) AS total,
    row_number() OVER (PARTITION BY AlertDate, KPI ORDER BY COUNT(*) DESC, ReturnReasonClean) AS r
  FROM w GROUP BY AlertDate, KPI, Severity, ReturnReasonClean
),
skus AS (
  SELECT AlertDate, KPI, Severity, StockCode,
    CAST(coalesce(SUM(CAST(RefundAmount AS DECIMAL(28,6))), 0) AS DOUBLE) AS amt,
    row_number() OVER (PARTITION BY AlertDate, KPI ORDER BY coalesce(SUM(CAST(RefundAmount AS DECIMAL(28,6))), 0) DESC, StockCode) AS r
  FROM w GROUP BY AlertDate, KPI, Severity, StockCode
),
c AS (
  SELECT AlertDate, KPI, Severity, r AS o, 'return_reason' AS CauseCode, n / total AS Score,
    CAST(NULL AS DOUBLE) AS EvidenceNumber, CAST(n AS BIGINT) AS EvidenceCount, ReturnReasonClean AS EvidenceText
  FROM reasons WHERE r <= 3
  UNION ALL
  SELECT AlertDate, KPI, Severity, 4, 'sku_concentration', 0.35, amt, NULL, StockCode FROM skus WHERE r = 1
  UNION ALL
  SELECT AlertDate, KPI, Severity, 1, 'unspecified_quality', 0.5, NULL, NULL, NULL
  FROM a WHERE AlertDate NOT IN (SELECT AlertDate FROM w)
),
p AS (SELECT *, round_even(CAST(Score AS DOUBLE) / SUM(CAST(Score AS DOUBLE)) OVER (PARTITION BY AlertDate, KPI), 3) AS Probability FROM c)
SELECT AlertDate, KPI, Severity,
  CAST(row_number() OVER (PARTITION BY AlertDate, KPI ORDER BY Probability DESC, o) AS INTEGER) AS Rank,
  CauseCode, CAST(Score AS DOUBLE) AS Score, Probability, EvidenceNumber, CAST(NULL AS DOUBLE) AS EvidenceBaseline,
  EvidenceCount, EvidenceText
FROM p
