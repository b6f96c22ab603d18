-- The midnight that splits each feature's values best, by comparing the two
-- distribution functions of every midnight at every value.
WITH long AS (
  SELECT CAST(record_time AT TIME ZONE 'UTC' AS DATE) AS day, unnest(['humidity', 'noise_level', 'temperature']) AS feature,
         unnest([humidity, noise_level, temperature]) AS value
  FROM scored_readings WHERE record_time IS NOT NULL
),
finite AS (SELECT * FROM long WHERE value IS NOT NULL AND CAST(value AS VARCHAR) NOT IN ('nan', 'inf', '-inf')),
midnights AS (
  SELECT feature, CAST(unnest(generate_series(min(day) + INTERVAL 1 DAY, CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS midnight
  FROM finite GROUP BY feature
),
counts AS (
  SELECT feature, midnight, value, count(*) FILTER (WHERE day < midnight) AS b, count(*) FILTER (WHERE day >= midnight) AS a
  FROM finite JOIN midnights USING (feature) GROUP BY ALL
),
shares AS (
  SELECT feature, midnight, sum(b) OVER v / sum(b) OVER w AS fb, sum(a) OVER v / sum(a) OVER w AS fa, sum(b) OVER w AS n, sum(a) OVER w AS m
  FROM counts WINDOW w AS (PARTITION BY feature, midnight), v AS (PARTITION BY feature, midnight ORDER BY value)
),
splits AS (
  SELECT feature, midnight, any_value(n) AS n, any_value(m) AS m, max(abs(fb - fa)) AS d, max(abs(fb - fa)) * sqrt(any_value(n) * any_value(m) / (any_value(n) + any_value(m))) AS strength
  FROM shares GROUP BY feature, midnight
),
best AS (SELECT feature, max(strength) AS strength FROM splits GROUP BY feature),
won AS (
  SELECT feature, min(midnight) AS midnight FROM splits JOIN best USING (feature) WHERE splits.strength >= best.strength - 1e-9 GROUP BY feature
)
SELECT feature, midnight AS changed_on, CAST(n AS BIGINT) AS n_before, CAST(m AS BIGINT) AS n_after, d AS ks_statistic, strength,
       (SELECT median(value) FROM finite f WHERE f.feature = won.feature AND day < won.midnight) AS median_before,
       (SELECT median(value) FROM finite f WHERE f.feature = won.feature AND day >= won.midnight) AS median_after
FROM won JOIN splits USING (feature, midnight)
