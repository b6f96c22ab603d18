-- Each promotion with the time it stayed current and the run that served.
WITH with_model AS (
  SELECT DISTINCT run_id FROM scaler_params WHERE run_id IN (SELECT run_id FROM forest_nodes)
), fallback AS (
  SELECT r.run_id FROM model_runs r JOIN with_model USING (run_id) ORDER BY r.start_time, r.run_id LIMIT 1
)
SELECT p.promo_seq, p.run_id, p.promoted_at AS effective_from,
       lead(p.promoted_at) OVER (ORDER BY p.promo_seq) AS effective_to,
       p.run_id IN (SELECT run_id FROM with_model) AS has_model,
       CASE WHEN p.run_id IN (SELECT run_id FROM with_model) THEN p.run_id ELSE (SELECT run_id FROM fallback) END AS serving_run_id
FROM model_promotions p
