-- Windows of one phone and sensor whose labelled readings carry two or more activities.
WITH tagged AS (
  SELECT 'ACC' AS sensor, * FROM acc_readings
  UNION ALL
  SELECT 'GYR' AS sensor, * FROM gyr_readings
)
SELECT sensor, arrival_ms - ((arrival_ms % 10000) + 10000) % 10000 AS window_start_ms,
       user_id, device,
       list_sort(list_distinct(list(gt))) AS activities,
       count(*) AS n
FROM tagged
WHERE gt IS NOT NULL AND gt <> '' AND gt <> 'null'
  AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT gt) >= 2
