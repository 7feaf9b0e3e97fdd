-- Fused full-profile features of labelled 10 s windows present in both sensor
-- tables, written from the definitions of the moments (not from the library's
-- aggregates): skew and kurtosis sums are sum(d^3) / var_pop^1.5 and
-- sum(d^4) / var_pop^2 with d the deviation from the window mean.
WITH readings AS (
  SELECT 'ACC' AS sensor, * FROM acc_readings
  UNION ALL
  SELECT 'GYR' AS sensor, * FROM gyr_readings
),
usable AS (
  SELECT sensor, user_id, device, gt, x, y, z,
         arrival_ms - ((arrival_ms % 10000) + 10000) % 10000 AS window_start_ms
  FROM readings
  WHERE gt IS NOT NULL AND gt <> '' AND gt <> 'null'
    AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
),
dev AS (
  SELECT *,
         x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy, z - avg(z) OVER w AS dz
  FROM usable
  WINDOW w AS (PARTITION BY sensor, window_start_ms, user_id, device, gt)
),
feat AS (
  SELECT sensor, window_start_ms, user_id, device, gt,
         sum(dx * dx * dx) / pow(nullif(var_pop(x), 0), 1.5) AS skew_x,
         sum(dy * dy * dy) / pow(nullif(var_pop(y), 0), 1.5) AS skew_y,
         sum(dz * dz * dz) / pow(nullif(var_pop(z), 0), 1.5) AS skew_z,
         sum(dx * dx * dx * dx) / pow(nullif(var_pop(x), 0), 2) AS kurt_x,
         sum(dy * dy * dy * dy) / pow(nullif(var_pop(y), 0), 2) AS kurt_y,
         sum(dz * dz * dz * dz) / pow(nullif(var_pop(z), 0), 2) AS kurt_z,
         var_pop(x) AS var_x, var_pop(y) AS var_y, var_pop(z) AS var_z,
         covar_pop(x, y) AS cov_xy, covar_pop(x, z) AS cov_xz, covar_pop(y, z) AS cov_yz,
         avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z
  FROM dev
  GROUP BY sensor, window_start_ms, user_id, device, gt
)
SELECT a.window_start_ms, a.user_id, a.device, a.gt,
       a.skew_x AS acc_skew_x, a.skew_y AS acc_skew_y, a.skew_z AS acc_skew_z,
       a.kurt_x AS acc_kurt_x, a.kurt_y AS acc_kurt_y, a.kurt_z AS acc_kurt_z,
       a.var_x AS acc_var_x, a.var_y AS acc_var_y, a.var_z AS acc_var_z,
       a.cov_xy AS acc_cov_xy, a.cov_xz AS acc_cov_xz, a.cov_yz AS acc_cov_yz,
       a.mean_x AS acc_mean_x, a.mean_y AS acc_mean_y, a.mean_z AS acc_mean_z,
       g.skew_x AS gyr_skew_x, g.skew_y AS gyr_skew_y, g.skew_z AS gyr_skew_z,
       g.kurt_x AS gyr_kurt_x, g.kurt_y AS gyr_kurt_y, g.kurt_z AS gyr_kurt_z,
       g.var_x AS gyr_var_x, g.var_y AS gyr_var_y, g.var_z AS gyr_var_z,
       g.cov_xy AS gyr_cov_xy, g.cov_xz AS gyr_cov_xz, g.cov_yz AS gyr_cov_yz,
       g.mean_x AS gyr_mean_x, g.mean_y AS gyr_mean_y, g.mean_z AS gyr_mean_z
FROM feat a
JOIN feat g
  ON a.window_start_ms = g.window_start_ms AND a.user_id = g.user_id
 AND a.device = g.device AND a.gt = g.gt
WHERE a.sensor = 'ACC' AND g.sensor = 'GYR'
