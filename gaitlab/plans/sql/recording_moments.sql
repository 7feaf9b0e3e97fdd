-- Full-profile moments over each whole labelled recording of a sensor, user,
-- phone and activity (no time buckets), from the definitions.
WITH tagged AS (
  SELECT 'ACC' AS sensor, * FROM acc_readings
  UNION ALL
  SELECT 'GYR' AS sensor, * FROM gyr_readings
),
usable AS (
  SELECT sensor, user_id, device, gt, x, y, z
  FROM tagged
  WHERE gt IS NOT NULL AND gt <> '' AND gt <> 'null'
    AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
),
dev AS (
  SELECT *,
         x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy, z - avg(z) OVER w AS dz
  FROM usable
  WINDOW w AS (PARTITION BY sensor, user_id, device, gt)
)
SELECT sensor, user_id, device, gt,
       count(*) AS n,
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
GROUP BY sensor, user_id, device, gt
