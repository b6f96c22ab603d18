-- Daily medians per station, less the median of all stations' medians, and the
-- least-squares line through what is left.
WITH each AS (SELECT DISTINCT station_id, record_time, humidity, noise_level, temperature FROM scored_readings),
long AS (
  SELECT station_id, CAST(record_time AT TIME ZONE 'UTC' AS DATE) AS day, unnest(['humidity', 'noise_level', 'temperature']) AS feature,
         unnest([humidity, noise_level, temperature]) AS value
  FROM each
),
levels AS (
  SELECT station_id, feature, day, median(value) AS level FROM long
  WHERE value IS NOT NULL AND value <> -999 AND CAST(value AS VARCHAR) NOT IN ('nan', 'inf', '-inf') GROUP BY ALL
),
offsets AS (
  SELECT station_id, feature, date_diff('day', DATE '2025-03-01', day) AS x, level - median(level) OVER (PARTITION BY feature, day) AS y FROM levels
)
SELECT station_id, feature, count(*) AS n_days, avg(y) AS mean_offset,
       CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS offset_per_day,
       CASE WHEN count(*) > 2 THEN sqrt((regr_syy(y, x) - regr_sxy(y, x) ^ 2 / regr_sxx(y, x)) / (count(*) - 2) / regr_sxx(y, x)) END AS slope_error
FROM offsets GROUP BY station_id, feature
