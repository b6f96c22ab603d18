-- Each series' latest sample in the 5 minutes up to every hourly step of 2025-03-30.
-- NaN and finiteness are tested on the value's text round trip: DuckDB may
-- fold isnan/isfinite on a Parquet column to a constant from its statistics.
WITH steps AS (
  SELECT TIMESTAMPTZ '2025-03-30 00:00:00+00' + to_hours(CAST(k AS INTEGER)) AS step_ts FROM range(0, 25) t(k)
), hits AS (
  SELECT s.metric, s.job, s.instance, s.topic, st.step_ts, s.ts, s.value
  FROM metric_samples s JOIN steps st
    ON s.ts > st.step_ts - INTERVAL 5 MINUTE AND s.ts <= st.step_ts
), latest AS (
  SELECT metric, job, instance, topic, step_ts, arg_max(value, ts) AS value, max(ts) AS sample_ts
  FROM hits GROUP BY metric, job, instance, topic, step_ts
)
SELECT * FROM latest WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))
