-- Every row with its position by time, station and batch.
SELECT station_id, record_time, humidity, noise_level, temperature, is_outlier, model_version, batch_id,
       CAST(row_number() OVER (ORDER BY record_time ASC, station_id ASC, batch_id ASC,
            humidity ASC NULLS LAST, noise_level ASC NULLS LAST, temperature ASC NULLS LAST,
            model_version ASC NULLS LAST, is_outlier ASC NULLS LAST) AS BIGINT) AS rank
FROM scored_readings
