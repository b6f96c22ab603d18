-- All rows of the readings log.
SELECT CAST(count(*) AS BIGINT) AS n_rows FROM scored_readings
