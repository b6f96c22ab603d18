-- Isolation score of every input row (the rows placed at "source", with
-- humidity, noise_level and temperature) under the serving model, walking each
-- stored tree in SQL: start at node 0, go left when the scaled value of the
-- node's feature is <= its threshold, until a leaf; path length is the
-- leaf's depth plus c(node_size); score = 2^(-mean path / c(sample_size)).
-- Null when a reading is not finite. A node splits only when its feature,
-- threshold and both children are present and both children exist; any
-- other node is a leaf.
-- NaN and finiteness are tested on the value's text round trip: DuckDB may
-- fold isnan/isfinite on a Parquet column to a constant from its statistics.
WITH RECURSIVE
current AS ({current_model}),
run AS (SELECT * FROM model_runs WHERE run_id = (SELECT run_id FROM current)),
sc AS (
  SELECT feature, any_value(mean) AS mean, any_value(scale) AS scale
  FROM scaler_params WHERE run_id = (SELECT run_id FROM current) GROUP BY feature
),
stored AS (
  SELECT DISTINCT tree_id, node_id, depth, feature, threshold, left_child, right_child, node_size
  FROM forest_nodes WHERE run_id = (SELECT run_id FROM current)
),
nodes AS (
  SELECT s.tree_id, s.node_id, s.depth, s.threshold, s.left_child, s.right_child, s.node_size,
         CASE WHEN s.feature IS NOT NULL AND s.threshold IS NOT NULL
                   AND l.node_id IS NOT NULL AND r.node_id IS NOT NULL THEN s.feature END AS feature
  FROM stored s
  LEFT JOIN stored l ON l.tree_id = s.tree_id AND l.node_id = s.left_child
  LEFT JOIN stored r ON r.tree_id = s.tree_id AND r.node_id = s.right_child
),
source AS ({rows}),
readings AS (
  SELECT row_number() OVER () AS rid, *,
         (humidity - (SELECT mean FROM sc WHERE feature = 'humidity')) / (SELECT scale FROM sc WHERE feature = 'humidity') AS zh,
         (noise_level - (SELECT mean FROM sc WHERE feature = 'noise_level')) / (SELECT scale FROM sc WHERE feature = 'noise_level') AS zn,
         (temperature - (SELECT mean FROM sc WHERE feature = 'temperature')) / (SELECT scale FROM sc WHERE feature = 'temperature') AS zt
  FROM source
),
finite AS (
  SELECT * FROM readings
  WHERE isfinite(CAST(CAST(humidity AS VARCHAR) AS DOUBLE))
    AND isfinite(CAST(CAST(noise_level AS VARCHAR) AS DOUBLE))
    AND isfinite(CAST(CAST(temperature AS VARCHAR) AS DOUBLE))
),
walk(rid, tree_id, node_id) AS (
  SELECT f.rid, r.tree_id, r.node_id FROM finite f JOIN nodes r ON r.node_id = 0
  UNION ALL
  SELECT w.rid, w.tree_id,
         CASE WHEN (CASE n.feature WHEN 'humidity' THEN f.zh WHEN 'noise_level' THEN f.zn ELSE f.zt END) <= n.threshold
              THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN finite f ON f.rid = w.rid
  WHERE n.feature IS NOT NULL
),
paths AS (
  SELECT w.rid,
         avg(n.depth + CASE WHEN n.node_size > 2 THEN 2 * (ln(n.node_size - 1) + 0.5772156649) - 2.0 * (n.node_size - 1) / n.node_size
                            WHEN n.node_size = 2 THEN 1.0 ELSE 0.0 END) AS mean_path
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL
  GROUP BY w.rid
),
norm AS (
  SELECT CASE WHEN sample_size > 2 THEN 2 * (ln(sample_size - 1) + 0.5772156649) - 2.0 * (sample_size - 1) / sample_size
              WHEN sample_size = 2 THEN 1.0 ELSE 0.0 END AS c,
         score_threshold, run_id
  FROM run
)
SELECT r.* EXCLUDE (rid, zh, zn, zt),
       CASE WHEN p.mean_path IS NULL THEN NULL
            WHEN (SELECT c FROM norm) = 0 THEN 0.5
            ELSE power(2.0, -p.mean_path / (SELECT c FROM norm)) END AS anomaly_score,
       (SELECT score_threshold FROM norm) AS score_threshold,
       (SELECT run_id FROM norm) AS run_id
FROM readings r LEFT JOIN paths p USING (rid)
