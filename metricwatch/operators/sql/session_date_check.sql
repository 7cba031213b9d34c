-- Traffic dates on more than one raw row, with distinct raw session texts.
SELECT Date, COUNT(*) AS Rows, COUNT(DISTINCT Sessions) AS DistinctSessions
FROM web_sessions GROUP BY Date HAVING COUNT(*) > 1
