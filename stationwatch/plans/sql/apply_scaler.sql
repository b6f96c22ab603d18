-- Every reading standardised with the serving run's scaler.
WITH current AS ({current_model}),
sc AS (
  SELECT feature, any_value(mean) AS mean, any_value(scale) AS scale
  FROM scaler_params WHERE run_id = (SELECT run_id FROM current) GROUP BY feature
)
SELECT station_id, record_time, batch_id,
       (humidity - (SELECT mean FROM sc WHERE feature = 'humidity')) / (SELECT scale FROM sc WHERE feature = 'humidity') AS humidity,
       (noise_level - (SELECT mean FROM sc WHERE feature = 'noise_level')) / (SELECT scale FROM sc WHERE feature = 'noise_level') AS noise_level,
       (temperature - (SELECT mean FROM sc WHERE feature = 'temperature')) / (SELECT scale FROM sc WHERE feature = 'temperature') AS temperature
FROM scored_readings
