-- Ten newest flagged rows with their rank.
SELECT * FROM (
  SELECT station_id, record_time, humidity, noise_level, temperature, is_outlier, model_version, batch_id,
         CAST(row_number() OVER (ORDER BY record_time DESC, station_id ASC, batch_id DESC,
              humidity ASC NULLS LAST, noise_level ASC NULLS LAST, temperature ASC NULLS LAST,
              model_version ASC NULLS LAST, is_outlier ASC NULLS LAST) AS INTEGER) AS rank
  FROM scored_readings WHERE is_outlier
) WHERE rank <= 10
