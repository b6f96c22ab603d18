-- Rows in the 4 hours ending 2025-03-31 00:00 UTC, both ends inclusive.
SELECT station_id, record_time, humidity, noise_level, temperature, is_outlier, model_version, batch_id
FROM scored_readings
WHERE record_time BETWEEN TIMESTAMPTZ '2025-03-30 20:00:00+00' AND TIMESTAMPTZ '2025-03-31 00:00:00+00'
