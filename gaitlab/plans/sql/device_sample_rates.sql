-- Each phone's sampling rate per sensor: readings over 10 s times active buckets.
WITH tagged AS (
  SELECT 'ACC' AS sensor, * FROM acc_readings
  UNION ALL
  SELECT 'GYR' AS sensor, * FROM gyr_readings
),
models AS (
  SELECT sensor, device, model, count(*) AS m,
         row_number() OVER (PARTITION BY sensor, device ORDER BY count(*) DESC, model) AS r
  FROM tagged GROUP BY sensor, device, model
),
totals AS (
  SELECT sensor, device, count(*) AS readings,
         count(DISTINCT (arrival_ms - ((arrival_ms % 10000) + 10000) % 10000)) AS buckets
  FROM tagged GROUP BY sensor, device
)
SELECT t.sensor, t.device, m.model, t.readings, t.buckets,
       t.readings / (10.0 * t.buckets) AS rate_hz
FROM totals t JOIN models m ON t.sensor = m.sensor AND t.device = m.device AND m.r = 1
