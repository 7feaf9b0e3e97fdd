-- The accelerometer table as a headed CSV reads it back: empty labels become NULL.
SELECT idx, arrival_ms, creation_ns, x, y, z, user_id, model, device, nullif(gt, '') AS gt
FROM acc_readings
