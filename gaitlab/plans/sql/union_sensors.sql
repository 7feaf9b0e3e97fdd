-- Both reading tables tagged with their sensor, all rows kept.
SELECT idx, arrival_ms, creation_ns, x, y, z, user_id, model, device, gt, 'ACC' AS sensor
FROM acc_readings
UNION ALL
SELECT idx, arrival_ms, creation_ns, x, y, z, user_id, model, device, gt, 'GYR' AS sensor
FROM gyr_readings
