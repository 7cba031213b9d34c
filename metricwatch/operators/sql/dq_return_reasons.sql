-- Frequency, share and rank of cleaned return reasons.
SELECT ReturnReasonClean, COUNT(*) AS Count,
  COUNT(*) / (SELECT COUNT(*) FROM clean_returns) AS Share,
  CAST(row_number() OVER (ORDER BY COUNT(*) DESC, ReturnReasonClean) AS INTEGER) AS Rank
FROM clean_returns GROUP BY ReturnReasonClean
