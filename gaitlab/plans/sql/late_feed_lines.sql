-- Used feed lines that arrive after both of their sliding windows were closed by a
-- 10 s watermark: M is the largest arrival_ms of earlier used lines (line_no order).
WITH lines AS (
  SELECT line_no, regexp_replace(value, '\r$', '') AS v FROM sensor_feed
),
fields AS (
  SELECT line_no, string_split(v, ',') AS f FROM lines
),
used AS (
  SELECT line_no, CAST(f[2] AS BIGINT) AS arrival_ms, f[7] AS user_id, f[9] AS device,
         f[11] AS sensor
  FROM fields
  WHERE f[1] <> 'Index' AND len(f) = 11 AND f[11] IN ('ACC', 'GYR')
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(f[4] AS DOUBLE)) AND isfinite(TRY_CAST(f[5] AS DOUBLE))
    AND isfinite(TRY_CAST(f[6] AS DOUBLE))
),
marked AS (
  SELECT *, max(arrival_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM used
)
SELECT line_no, sensor, user_id, device, arrival_ms, m - arrival_ms AS lateness_ms
FROM marked
WHERE m IS NOT NULL
  AND arrival_ms - ((arrival_ms % 5000) + 5000) % 5000 + 10000 <= m - 10000
