-- Tagged readings with the display name of their user code.
WITH tagged AS (
  SELECT idx, arrival_ms, creation_ns, x, y, z, user_id, model, device, gt, 'ACC' AS sensor
  FROM acc_readings
  UNION ALL
  SELECT idx, arrival_ms, creation_ns, x, y, z, user_id, model, device, gt, 'GYR' AS sensor
  FROM gyr_readings
)
SELECT t.*, a.display_name
FROM tagged t JOIN user_aliases a ON t.user_id = a.user_id
