-- Display subjects for each distinct user, phone and activity of the accelerometer table.
SELECT DISTINCT user_id, device, gt,
       user_id || ' with ' || device || ' does ' || gt AS subject_full,
       user_id || '(' || gt || ')' AS subject_basic
FROM acc_readings
WHERE gt IS NOT NULL
