-- Rows recorded strictly after the serving run's training cutoff.
WITH current AS ({current_model})
SELECT station_id, record_time, humidity, noise_level, temperature, is_outlier, model_version, batch_id
FROM scored_readings
WHERE record_time > (SELECT train_to FROM model_runs WHERE run_id = (SELECT run_id FROM current))
