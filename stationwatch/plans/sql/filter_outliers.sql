-- Flagged rows; a null flag is never returned.
SELECT station_id, record_time, humidity, noise_level, temperature, is_outlier, model_version, batch_id
FROM scored_readings WHERE is_outlier
