-- The last write per (station_id, record_time): the largest batch_id, and
-- among rows tied on it the largest values in column order (null below any
-- value, NaN above every number).
-- NaN and finiteness are tested on the value's text round trip: DuckDB may
-- fold isnan/isfinite on a Parquet column to a constant from its statistics.
SELECT station_id, record_time, humidity, noise_level, temperature, is_outlier, model_version, batch_id
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY station_id, record_time
           ORDER BY batch_id DESC NULLS LAST, humidity DESC NULLS LAST, noise_level DESC NULLS LAST,
                    temperature DESC NULLS LAST, is_outlier DESC NULLS LAST, model_version DESC NULLS LAST
         ) AS pick
  FROM scored_readings
) AS ranked
WHERE pick = 1
