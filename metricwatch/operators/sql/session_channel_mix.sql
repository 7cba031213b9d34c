-- Days, filled sessions and share of days per cleaned channel and device.
SELECT ChannelClean, DeviceClean, COUNT(*) AS Days,
  CAST(coalesce(SUM(CAST(Sessions AS DECIMAL(28,6))), 0) AS DOUBLE) AS Sessions,
  COUNT(*) / (SELECT COUNT(*) FROM clean_sessions) AS Share
FROM clean_sessions GROUP BY ChannelClean, DeviceClean
