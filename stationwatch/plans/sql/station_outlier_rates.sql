-- Share of outliers per station and UTC day. Rows equal in station, time and
-- readings are one reading; its newest batch gives the verdict.
WITH each AS (
  SELECT station_id, record_time,
         first(is_outlier ORDER BY batch_id DESC, is_outlier DESC NULLS LAST) AS verdict
  FROM scored_readings GROUP BY station_id, record_time, humidity, noise_level, temperature
)
SELECT station_id, CAST(record_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_readings, count(verdict) AS n_labelled, count(*) FILTER (WHERE verdict) AS n_outliers,
       CASE WHEN count(verdict) > 0 THEN count(*) FILTER (WHERE verdict) / count(verdict) END AS outlier_rate
FROM each GROUP BY ALL
