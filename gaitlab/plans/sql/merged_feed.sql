-- The merged recording: both tables tagged, aliased and numbered by arrival time.
WITH tagged AS (
  SELECT idx, arrival_ms, creation_ns, x, y, z, user_id, model, device, gt, 'ACC' AS sensor
  FROM acc_readings
  UNION ALL
  SELECT idx, arrival_ms, creation_ns, x, y, z, user_id, model, device, gt, 'GYR' AS sensor
  FROM gyr_readings
)
SELECT row_number() OVER (ORDER BY t.arrival_ms, t.sensor, t.user_id, t.device, t.idx) AS position,
       t.idx, t.arrival_ms, t.creation_ns, t.x, t.y, t.z, a.display_name AS user_name,
       t.model, t.device, t.gt, t.sensor
FROM tagged t JOIN user_aliases a ON t.user_id = a.user_id
