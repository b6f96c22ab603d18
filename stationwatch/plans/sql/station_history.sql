-- Each station's rows newest first with a position per station.
SELECT station_id, record_time, humidity, noise_level, temperature, is_outlier, model_version, batch_id,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY record_time DESC, batch_id DESC,
            humidity ASC NULLS LAST, noise_level ASC NULLS LAST, temperature ASC NULLS LAST,
            model_version ASC NULLS LAST, is_outlier ASC NULLS LAST) AS BIGINT) AS position
FROM scored_readings
