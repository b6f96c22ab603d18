-- Extrapolated increase per series and step from counter_summary.
WITH summary AS ({counter_summary}),
gaps AS (
  SELECT *, tk - t1 AS sampled, (tk - t1) / (n - 1) AS avg_gap,
         epoch_us(step_ts) / 1e6 AS step_s
  FROM summary
), edges AS (
  SELECT *,
         CASE WHEN inc > 0 AND sampled * v1 / inc < t1 - (step_s - {window_seconds})
              THEN sampled * v1 / inc ELSE t1 - (step_s - {window_seconds}) END AS to_start,
         step_s - tk AS to_end
  FROM gaps
)
SELECT metric, job, instance, topic, step_ts,
       inc * (sampled
              + CASE WHEN to_start < avg_gap * 1.1 THEN to_start ELSE avg_gap / 2 END
              + CASE WHEN to_end < avg_gap * 1.1 THEN to_end ELSE avg_gap / 2 END) / sampled AS increase
FROM edges
