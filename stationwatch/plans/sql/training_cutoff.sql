-- Latest record time of the snapshot.
SELECT max(record_time) AS cutoff FROM scored_readings
