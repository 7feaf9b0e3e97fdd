-- Tagged readings of both tables numbered 1..N by arrival time, then sensor,
-- user, phone and sample number.
WITH tagged AS (
  SELECT idx, arrival_ms, creation_ns, x, y, z, user_id, model, device, gt, 'ACC' AS sensor
  FROM acc_readings
  UNION ALL
  SELECT idx, arrival_ms, creation_ns, x, y, z, user_id, model, device, gt, 'GYR' AS sensor
  FROM gyr_readings
)
SELECT *, row_number() OVER (ORDER BY arrival_ms, sensor, user_id, device, idx) AS position
FROM tagged
