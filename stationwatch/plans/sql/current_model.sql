-- The serving run: the run of the highest promo_seq when it has a stored
-- scaler and forest, else the earliest-started run that has both.
WITH with_model AS (
  SELECT DISTINCT run_id FROM scaler_params
  WHERE run_id IN (SELECT run_id FROM forest_nodes)
), fallback AS (
  SELECT r.run_id FROM model_runs r JOIN with_model USING (run_id) ORDER BY r.start_time, r.run_id LIMIT 1
), requested AS (
  SELECT run_id FROM model_promotions ORDER BY promo_seq DESC LIMIT 1
)
SELECT CASE WHEN (SELECT run_id FROM requested) IN (SELECT run_id FROM with_model)
            THEN (SELECT run_id FROM requested) ELSE (SELECT run_id FROM fallback) END AS run_id
