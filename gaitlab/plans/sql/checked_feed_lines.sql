-- Every feed line with its decoded fields and the reason it is rejected (NULL when valid).
WITH lines AS (
  SELECT line_no, value, regexp_replace(value, '\r$', '') AS v FROM sensor_feed
),
fields AS (
  SELECT line_no, value, string_split(v, ',') AS f FROM lines
),
checked AS (
  SELECT *,
         len(f) = 11
         AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(f[4] AS DOUBLE)) AND isfinite(TRY_CAST(f[5] AS DOUBLE))
         AND isfinite(TRY_CAST(f[6] AS DOUBLE)) AS numbers_ok
  FROM fields
)
SELECT line_no, value,
       CASE WHEN f[1] = 'Index' THEN 'header'
            WHEN len(f) <> 11 THEN 'field_count'
            WHEN NOT coalesce(numbers_ok, false) THEN 'bad_number' END AS reason,
       CASE WHEN coalesce(numbers_ok, false) THEN CAST(f[1] AS BIGINT) END AS idx,
       CASE WHEN coalesce(numbers_ok, false) THEN CAST(f[2] AS BIGINT) END AS arrival_ms,
       CASE WHEN coalesce(numbers_ok, false) THEN CAST(f[3] AS BIGINT) END AS creation_ns,
       CASE WHEN coalesce(numbers_ok, false) THEN CAST(f[4] AS DOUBLE) END AS x,
       CASE WHEN coalesce(numbers_ok, false) THEN CAST(f[5] AS DOUBLE) END AS y,
       CASE WHEN coalesce(numbers_ok, false) THEN CAST(f[6] AS DOUBLE) END AS z,
       f[7] AS user_id, f[8] AS model, f[9] AS device, f[10] AS gt, f[11] AS sensor
FROM checked
