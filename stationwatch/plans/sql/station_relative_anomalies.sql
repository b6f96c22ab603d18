-- Readings far from their own station's median, in units of its median distance.
WITH each AS (
  SELECT station_id, record_time, humidity, noise_level, temperature,
         first(is_outlier ORDER BY batch_id DESC, is_outlier DESC NULLS LAST) AS model_verdict
  FROM scored_readings GROUP BY station_id, record_time, humidity, noise_level, temperature
),
usable AS (
  SELECT *, CASE WHEN humidity <> -999 AND CAST(humidity AS VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN humidity END AS h,
         CASE WHEN noise_level <> -999 AND CAST(noise_level AS VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN noise_level END AS n,
         CASE WHEN temperature <> -999 AND CAST(temperature AS VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN temperature END AS t FROM each
),
centred AS (
  SELECT *, h - median(h) OVER s AS dh, n - median(n) OVER s AS dn, t - median(t) OVER s AS dt FROM usable WINDOW s AS (PARTITION BY station_id)
),
rated AS (
  SELECT *, 0.6745 * dh / nullif(median(abs(dh)) OVER s, 0) AS humidity_deviation,
         0.6745 * dn / nullif(median(abs(dn)) OVER s, 0) AS noise_level_deviation,
         0.6745 * dt / nullif(median(abs(dt)) OVER s, 0) AS temperature_deviation
  FROM centred WINDOW s AS (PARTITION BY station_id)
)
SELECT station_id, record_time, humidity, noise_level, temperature, humidity_deviation, noise_level_deviation, temperature_deviation, model_verdict
FROM rated
WHERE greatest(abs(humidity_deviation), abs(noise_level_deviation), abs(temperature_deviation)) > 3.5 + 1e-9
