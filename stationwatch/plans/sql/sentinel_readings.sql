-- Device faults per station and batch; a row counts in the first class that
-- fits. NaN and infinity are told apart by their text.
WITH rows AS (SELECT DISTINCT * FROM scored_readings),
texts AS (
  SELECT *, [CAST(humidity AS VARCHAR), CAST(noise_level AS VARCHAR), CAST(temperature AS VARCHAR)] AS shown FROM rows
),
classed AS (
  SELECT station_id, batch_id,
         CASE WHEN humidity = -999 OR noise_level = -999 OR temperature = -999 THEN 'sentinel'
              WHEN humidity < 0 OR (humidity > 100 AND shown[1] <> 'nan') OR noise_level < 0 OR temperature < -273.15
                   OR list_has_any(shown, ['inf', '-inf']) THEN 'impossible'
              WHEN is_outlier THEN 'outlier' END AS kind
  FROM texts
)
SELECT station_id, batch_id, count(*) FILTER (WHERE kind = 'sentinel') AS n_sentinel,
       count(*) FILTER (WHERE kind = 'impossible') AS n_out_of_bounds, count(*) FILTER (WHERE kind = 'outlier') AS n_model_outliers
FROM classed WHERE kind IS NOT NULL GROUP BY ALL
