-- Per counter series and evaluation step: distinct non-stale samples in the
-- window (step - {window_seconds} s, step], their count, first and last
-- sample, and the reset-corrected increase. Steps: {n_steps} steps of
-- {step_seconds} s from {first_step}.
-- NaN and finiteness are tested on the value's text round trip: DuckDB may
-- fold isnan/isfinite on a Parquet column to a constant from its statistics.
WITH steps AS (
  SELECT TIMESTAMPTZ '{first_step}' + to_seconds(CAST(k * {step_seconds} AS BIGINT)) AS step_ts
  FROM range(0, {n_steps}) AS t(k)
), samples AS (
  SELECT DISTINCT metric, job, instance, topic, ts, value FROM metric_samples
  WHERE metric IN ({metrics}) AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))
), windowed AS (
  SELECT s.*, st.step_ts FROM samples s JOIN steps st
    ON s.ts > st.step_ts - to_seconds(CAST({window_seconds} AS BIGINT)) AND s.ts <= st.step_ts
), stepped AS (
  SELECT *, lag(value) OVER (PARTITION BY metric, job, instance, topic, step_ts ORDER BY ts) AS prev
  FROM windowed
)
SELECT metric, job, instance, topic, step_ts, count(*) AS n,
       epoch_us(min(ts)) / 1e6 AS t1, epoch_us(max(ts)) / 1e6 AS tk,
       arg_min(value, ts) AS v1, arg_max(value, ts) AS vk,
       sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END) AS inc
FROM stepped GROUP BY metric, job, instance, topic, step_ts HAVING count(*) >= 2
