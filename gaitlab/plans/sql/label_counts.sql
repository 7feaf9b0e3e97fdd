-- Per labelled activity: rows in each reading table and fused windows.
WITH tagged AS (
  SELECT 'ACC' AS sensor, * FROM acc_readings
  UNION ALL
  SELECT 'GYR' AS sensor, * FROM gyr_readings
),
labelled AS (
  SELECT * FROM tagged WHERE gt IS NOT NULL AND gt <> '' AND gt <> 'null'
),
keys AS (
  SELECT DISTINCT sensor, arrival_ms - ((arrival_ms % 10000) + 10000) % 10000 AS w,
         user_id, device, gt
  FROM labelled
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
),
fused AS (
  SELECT a.gt, count(*) AS windows
  FROM keys a JOIN keys g
    ON a.w = g.w AND a.user_id = g.user_id AND a.device = g.device AND a.gt = g.gt
  WHERE a.sensor = 'ACC' AND g.sensor = 'GYR'
  GROUP BY a.gt
)
SELECT l.gt,
       count(*) FILTER (WHERE sensor = 'ACC') AS acc_readings,
       count(*) FILTER (WHERE sensor = 'GYR') AS gyr_readings,
       coalesce(any_value(f.windows), 0)::BIGINT AS windows
FROM labelled l LEFT JOIN fused f ON l.gt = f.gt
GROUP BY l.gt
