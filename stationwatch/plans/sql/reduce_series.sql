-- Each series collapsed to last, last non-NaN, min, max, total and distinct samples.
-- NaN and finiteness are tested on the value's text round trip: DuckDB may
-- fold isnan/isfinite on a Parquet column to a constant from its statistics.
WITH distinct_samples AS (
  SELECT metric, job, instance, topic, ts, any_value(value) AS value
  FROM metric_samples GROUP BY metric, job, instance, topic, ts
)
SELECT metric, job, instance, topic,
       arg_max(value, ts) AS last,
       arg_max(value, ts) FILTER (WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))) AS last_not_nan,
       min(value) FILTER (WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))) AS min,
       max(value) FILTER (WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))) AS max,
       sum(value) FILTER (WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))) AS total,
       CAST(count(*) AS BIGINT) AS n_samples
FROM distinct_samples GROUP BY metric, job, instance, topic
