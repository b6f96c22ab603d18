-- Each row's weighted mean of its station's up to 300 earlier finite
-- temperatures, the j-th oldest of n weighing 1 + 0.5 j / (n - 1), written as
-- a join of each row with those earlier values.
-- NaN and finiteness are tested on the value's text round trip: DuckDB may
-- fold isnan/isfinite on a Parquet column to a constant from its statistics.
WITH ordered AS (
  SELECT station_id, record_time, batch_id, temperature,
         coalesce(isfinite(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)), false) AS ok,
         row_number() OVER (PARTITION BY station_id ORDER BY record_time, batch_id, temperature NULLS LAST) AS pos
  FROM scored_readings
), counted AS (
  SELECT *,
         coalesce(sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY station_id ORDER BY pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS c
  FROM ordered
), finite_values AS (
  SELECT station_id, temperature AS x, c + 1 AS idx FROM counted WHERE ok
), pairs AS (
  SELECT r.station_id, r.record_time, r.batch_id, r.temperature, r.pos, least(r.c, 300) AS n,
         v.x, v.idx - (r.c - least(r.c, 300) + 1) AS j
  FROM counted r LEFT JOIN finite_values v
    ON v.station_id = r.station_id AND v.idx BETWEEN r.c - 299 AND r.c
)
SELECT station_id, record_time, batch_id, temperature,
       CASE WHEN max(n) = 0 THEN NULL
            WHEN max(n) = 1 THEN max(x)
            ELSE sum((1 + 0.5 * j / (n - 1)) * x) / sum(1 + 0.5 * j / (n - 1)) END AS baseline
FROM pairs GROUP BY station_id, pos, record_time, batch_id, temperature
