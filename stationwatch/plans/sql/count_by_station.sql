-- Rows per station, repeats included.
SELECT station_id, CAST(count(*) AS BIGINT) AS n_rows FROM scored_readings GROUP BY station_id
