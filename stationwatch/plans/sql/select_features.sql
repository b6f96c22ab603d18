-- The three readings in feature order.
SELECT CAST(humidity AS DOUBLE) AS humidity, CAST(noise_level AS DOUBLE) AS noise_level,
       CAST(temperature AS DOUBLE) AS temperature
FROM scored_readings
