-- Text label of every verdict.
SELECT station_id, record_time, humidity, noise_level, temperature, is_outlier, model_version, batch_id,
       CASE WHEN is_outlier THEN 'Outlier' WHEN NOT is_outlier THEN 'Normal' END AS label
FROM scored_readings
