-- Candidate causes of each profit alert, normalised to probabilities and ranked.
WITH a AS (SELECT Date AS AlertDate, KPI, Severity FROM dedupe_alerts WHERE KPI = 'Profit'),
top AS (
  SELECT AlertDate, string_agg(StockCode, ', ' ORDER BY Rank) FILTER (WHERE Rank <= 3) AS codes,
    max(CASE WHEN Rank = 1 THEN Amount END) AS top_amount
  FROM top_returned_skus_by_alert GROUP BY AlertDate
),
c AS (
  SELECT a.*, 1 AS o, 'refund_lift' AS CauseCode, l.Score, l.RecentRefunds AS EvidenceNumber,
    l.BaselineRefunds AS EvidenceBaseline, CAST(NULL AS BIGINT) AS EvidenceCount, CAST(NULL AS VARCHAR) AS EvidenceText
  FROM a JOIN refund_lift l USING (AlertDate)
  UNION ALL
  SELECT a.*, 2, 'sku_returns', 0.55, t.top_amount, NULL, NULL, t.codes FROM a JOIN top t USING (AlertDate)
  UNION ALL
  SELECT a.*, 3, 'supplier_mix', 0.35, NULL, NULL, NULL, NULL FROM a
  UNION ALL
  SELECT a.*, 4, 'order_decline', 0.45, NULL, NULL, v.RecentInvoices, NULL
  FROM a JOIN order_volume_decline v USING (AlertDate) WHERE v.Declining
  UNION ALL
  SELECT a.*, 5, 'product_mix', 0.25, NULL, NULL, NULL, NULL FROM a
),
p AS (SELECT *, round_even(CAST(Score AS DOUBLE) / SUM(CAST(Score AS DOUBLE)) OVER (PARTITION BY AlertDate, KPI), 3) AS Probability FROM c)
SELECT AlertDate, KPI, Severity,
  CAST(row_number() OVER (PARTITION BY AlertDate, KPI ORDER BY Probability DESC, o) AS INTEGER) AS Rank,
  CauseCode, CAST(Score AS DOUBLE) AS Score, Probability, CAST(EvidenceNumber AS DOUBLE) AS EvidenceNumber,
  CAST(EvidenceBaseline AS DOUBLE) AS EvidenceBaseline, EvidenceCount, EvidenceText
FROM p
