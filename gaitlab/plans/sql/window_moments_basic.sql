-- Basic-profile features of every labelled 10 s window of each sensor: sample
-- variance (NULL for one reading), population covariance and mean.
WITH tagged AS (
  SELECT 'ACC' AS sensor, * FROM acc_readings
  UNION ALL
  SELECT 'GYR' AS sensor, * FROM gyr_readings
),
usable AS (
  SELECT sensor, user_id, device, gt, x, y, z,
         arrival_ms - ((arrival_ms % 10000) + 10000) % 10000 AS window_start_ms
  FROM tagged
  WHERE gt IS NOT NULL AND gt <> '' AND gt <> 'null'
    AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
)
SELECT sensor, window_start_ms, user_id, device, gt,
       var_samp(x) AS var_x, var_samp(y) AS var_y, var_samp(z) AS var_z,
       covar_pop(x, y) AS cov_xy, covar_pop(x, z) AS cov_xz, covar_pop(y, z) AS cov_yz,
       avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z
FROM usable
GROUP BY sensor, window_start_ms, user_id, device, gt
