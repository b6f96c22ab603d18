-- Restarts of instances: overlapping falls of their counters.
WITH counters AS (
  SELECT DISTINCT metric, job, instance, topic, ts, value FROM metric_samples
  WHERE (ends_with(metric, '_total') OR ends_with(metric, '_sum')) AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan'
), compared AS (
  SELECT *, lag(ts) OVER series AS before_ts, lag(value) OVER series AS before_value FROM counters
  WINDOW series AS (PARTITION BY metric, job, instance, topic ORDER BY ts)
), falls AS (
  SELECT job, instance, metric, topic, before_ts AS a, ts AS b FROM compared WHERE value < before_value
), starts AS (
  -- A fall starts a restart if no other one of the instance goes on across its start.
  SELECT DISTINCT job, instance, a FROM falls AS f
  WHERE NOT EXISTS (SELECT 1 FROM falls AS g WHERE g.job = f.job AND g.instance = f.instance AND g.a < f.a AND g.b > f.a)
), placed AS (
  SELECT f.*, (SELECT max(s.a) FROM starts AS s WHERE s.job = f.job AND s.instance = f.instance AND s.a <= f.a) AS running_until FROM falls AS f
)
SELECT job, instance, running_until, max(b) AS running_again_at,
  CAST(count(DISTINCT metric || '/' || coalesce('t' || topic, '')) AS BIGINT) AS n_series
FROM placed GROUP BY job, instance, running_until
