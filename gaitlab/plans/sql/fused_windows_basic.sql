-- Basic-profile features of labelled 10 s windows present in both sensor tables.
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
),
feat AS (
  SELECT sensor, window_start_ms, user_id, device, gt,
         var_samp(x) AS var_x, var_samp(y) AS var_y, var_samp(z) AS var_z,
         covar_pop(x, y) AS cov_xy, covar_pop(x, z) AS cov_xz, covar_pop(y, z) AS cov_yz,
         avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z
  FROM usable
  GROUP BY sensor, window_start_ms, user_id, device, gt
)
SELECT a.window_start_ms, a.user_id, a.device, a.gt,
       a.var_x AS acc_var_x, a.var_y AS acc_var_y, a.var_z AS acc_var_z,
       a.cov_xy AS acc_cov_xy, a.cov_xz AS acc_cov_xz, a.cov_yz AS acc_cov_yz,
       a.mean_x AS acc_mean_x, a.mean_y AS acc_mean_y, a.mean_z AS acc_mean_z,
       g.var_x AS gyr_var_x, g.var_y AS gyr_var_y, g.var_z AS gyr_var_z,
       g.cov_xy AS gyr_cov_xy, g.cov_xz AS gyr_cov_xz, g.cov_yz AS gyr_cov_yz,
       g.mean_x AS gyr_mean_x, g.mean_y AS gyr_mean_y, g.mean_z AS gyr_mean_z
FROM feat a
JOIN feat g
  ON a.window_start_ms = g.window_start_ms AND a.user_id = g.user_id
 AND a.device = g.device AND a.gt = g.gt
WHERE a.sensor = 'ACC' AND g.sensor = 'GYR'
