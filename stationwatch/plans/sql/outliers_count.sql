-- Flagged rows in the 7 days ending 2025-03-31 00:00 UTC.
SELECT '7d' AS time_range, CAST(count(*) FILTER (WHERE is_outlier) AS BIGINT) AS outliers_count
FROM scored_readings
WHERE record_time BETWEEN TIMESTAMPTZ '2025-03-24 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 00:00:00+00'
