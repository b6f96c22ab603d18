-- Rate between the last two distinct samples per series and step.
-- NaN and finiteness are tested on the value's text round trip: DuckDB may
-- fold isnan/isfinite on a Parquet column to a constant from its statistics.
WITH steps AS (
  SELECT TIMESTAMPTZ '{first_step}' + to_seconds(CAST(k * {step_seconds} AS BIGINT)) AS step_ts
  FROM range(0, {n_steps}) AS t(k)
), samples AS (
  SELECT DISTINCT metric, job, instance, topic, ts, value FROM metric_samples
  WHERE metric IN ({metrics}) AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))
), ranked AS (
  SELECT s.*, st.step_ts,
         row_number() OVER (PARTITION BY s.metric, s.job, s.instance, s.topic, st.step_ts ORDER BY s.ts DESC) AS r
  FROM samples s JOIN steps st
    ON s.ts > st.step_ts - to_seconds(CAST({window_seconds} AS BIGINT)) AND s.ts <= st.step_ts
), pairs AS (
  SELECT metric, job, instance, topic, step_ts,
         arg_max(value, r) FILTER (WHERE r = 1) AS v2, arg_max(epoch_us(ts), r) FILTER (WHERE r = 1) AS t2,
         arg_max(value, r) FILTER (WHERE r = 2) AS v1, arg_max(epoch_us(ts), r) FILTER (WHERE r = 2) AS t1
  FROM ranked WHERE r <= 2 GROUP BY metric, job, instance, topic, step_ts
)
SELECT metric, job, instance, topic, step_ts,
       (CASE WHEN v2 < v1 THEN v2 ELSE v2 - v1 END) / ((t2 - t1) / 1e6) AS irate
FROM pairs WHERE v1 IS NOT NULL
