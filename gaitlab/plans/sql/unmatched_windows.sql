-- Labelled 10 s windows with readings of exactly one sensor, and that sensor's count.
WITH tagged AS (
  SELECT 'ACC' AS sensor, * FROM acc_readings
  UNION ALL
  SELECT 'GYR' AS sensor, * FROM gyr_readings
),
counts AS (
  SELECT sensor, arrival_ms - ((arrival_ms % 10000) + 10000) % 10000 AS window_start_ms,
         user_id, device, gt, count(*) AS n
  FROM tagged
  WHERE gt IS NOT NULL AND gt <> '' AND gt <> 'null'
    AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
  GROUP BY ALL
)
SELECT window_start_ms, user_id, device, gt, min(sensor) AS sensor, sum(n)::BIGINT AS n
FROM counts
GROUP BY window_start_ms, user_id, device, gt
HAVING count(*) = 1
