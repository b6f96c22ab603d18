-- Mean and population deviation (1 when 0) over rows with all readings finite.
-- NaN and finiteness are tested on the value's text round trip: DuckDB may
-- fold isnan/isfinite on a Parquet column to a constant from its statistics.
WITH rows AS (
  SELECT humidity, noise_level, temperature FROM scored_readings
  WHERE isfinite(CAST(CAST(humidity AS VARCHAR) AS DOUBLE)) AND isfinite(CAST(CAST(noise_level AS VARCHAR) AS DOUBLE)) AND isfinite(CAST(CAST(temperature AS VARCHAR) AS DOUBLE))
), stats AS (
  SELECT count(*) AS n, avg(humidity) AS mh, stddev_pop(humidity) AS sh,
         avg(noise_level) AS mn, stddev_pop(noise_level) AS sn,
         avg(temperature) AS mt, stddev_pop(temperature) AS st
  FROM rows
)
SELECT 'humidity' AS feature, mh AS mean, CASE WHEN sh = 0 THEN 1.0 ELSE sh END AS scale, CAST(n AS BIGINT) AS n_rows FROM stats
UNION ALL
SELECT 'noise_level', mn, CASE WHEN sn = 0 THEN 1.0 ELSE sn END, CAST(n AS BIGINT) FROM stats
UNION ALL
SELECT 'temperature', mt, CASE WHEN st = 0 THEN 1.0 ELSE st END, CAST(n AS BIGINT) FROM stats
