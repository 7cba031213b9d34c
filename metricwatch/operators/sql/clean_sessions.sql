-- Clean daily traffic: parsed counts filled forward, then backward, in date order; channel aliases;
-- device title-cased per run of letters.
WITH parsed AS (
  SELECT *,
    try_cast(regexp_replace(Sessions, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS s0,
    try_cast(regexp_replace(UniqueVisitors, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS v0
  FROM web_sessions
), typed AS (
  SELECT *, CASE WHEN isnan(s0) THEN NULL ELSE s0 END AS s, CASE WHEN isnan(v0) THEN NULL ELSE v0 END AS v FROM parsed
)
SELECT
  Date,
  coalesce(s,
    last_value(s IGNORE NULLS) OVER (ORDER BY Date, s IS NULL, s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(s IGNORE NULLS) OVER (ORDER BY Date, s IS NULL, s ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS Sessions,
  coalesce(v,
    last_value(v IGNORE NULLS) OVER (ORDER BY Date, v IS NULL, v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(v IGNORE NULLS) OVER (ORDER BY Date, v IS NULL, v ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS UniqueVisitors,
  Channel,
  Device,
  CASE Channel WHEN 'organic' THEN 'Organic' WHEN 'PAID' THEN 'Paid Search' ELSE coalesce(Channel, 'Unknown') END AS ChannelClean,
  coalesce(
    array_to_string(list_transform(regexp_extract_all(Device, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''),
    'Unknown') AS DeviceClean
FROM typed
