-- KS distance, limiting p-value and Wasserstein distance per feature between
-- rows before 2025-03-21 00:00 UTC and the rest, over the pooled empirical CDFs.
-- NaN and finiteness are tested on the value's text round trip: DuckDB may
-- fold isnan/isfinite on a Parquet column to a constant from its statistics.
WITH pooled AS (
  SELECT 'humidity' AS feature, humidity AS value, record_time < TIMESTAMPTZ '2025-03-21 00:00:00+00' AS is_base FROM scored_readings
  UNION ALL
  SELECT 'noise_level', noise_level, record_time < TIMESTAMPTZ '2025-03-21 00:00:00+00' FROM scored_readings
  UNION ALL
  SELECT 'temperature', temperature, record_time < TIMESTAMPTZ '2025-03-21 00:00:00+00' FROM scored_readings
), counts AS (
  SELECT feature, value, count(*) FILTER (WHERE is_base) AS cb, count(*) FILTER (WHERE NOT is_base) AS cc
  FROM pooled WHERE isfinite(CAST(CAST(value AS VARCHAR) AS DOUBLE)) GROUP BY feature, value
), sizes AS (
  SELECT feature, sum(cb) AS nb, sum(cc) AS nc FROM counts GROUP BY feature
), cdf AS (
  SELECT c.feature, c.value,
         sum(cb) OVER w / s.nb AS f, sum(cc) OVER w / s.nc AS g,
         lead(c.value) OVER (PARTITION BY c.feature ORDER BY c.value) AS next_value
  FROM counts c JOIN sizes s USING (feature)
  WINDOW w AS (PARTITION BY c.feature ORDER BY c.value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), stats AS (
  SELECT feature, max(abs(f - g)) AS d, sum(coalesce(abs(f - g) * (next_value - value), 0)) AS w
  FROM cdf GROUP BY feature
), names AS (
  SELECT * FROM (VALUES ('humidity'), ('noise_level'), ('temperature')) t(feature)
), joined AS (
  SELECT n.feature, CAST(coalesce(s.nb, 0) AS BIGINT) AS n_baseline, CAST(coalesce(s.nc, 0) AS BIGINT) AS n_current,
         CASE WHEN coalesce(s.nb, 0) > 0 AND coalesce(s.nc, 0) > 0 THEN st.d END AS ks_statistic,
         CASE WHEN coalesce(s.nb, 0) > 0 AND coalesce(s.nc, 0) > 0 THEN st.w END AS wasserstein_distance
  FROM names n LEFT JOIN sizes s USING (feature) LEFT JOIN stats st USING (feature)
), lam AS (
  SELECT *, ks_statistic * sqrt(CAST(n_baseline AS DOUBLE) * n_current / (n_baseline + n_current)) AS lam_v FROM joined
)
SELECT feature, ks_statistic,
       CASE WHEN ks_statistic IS NULL THEN NULL
            WHEN lam_v < 0.2 THEN 1.0
            ELSE least(greatest(2 * (SELECT sum((CASE WHEN k % 2 = 1 THEN 1.0 ELSE -1.0 END)
                                              * exp(-2.0 * k * k * lam_v * lam_v))
                                     FROM range(1, 101) AS terms(k)), 0.0), 1.0)
       END AS ks_p_value,
       wasserstein_distance, n_baseline, n_current
FROM lam
