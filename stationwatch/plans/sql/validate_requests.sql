-- The error a prediction request gets: a body that is not strict JSON, not an
-- object, or lacks a feature gets the missing-fields text; otherwise the
-- first feature that is not a finite JSON number is named.
-- DuckDB's JSON reader accepts a bare NaN or Infinity, which strict JSON
-- does not, so such tokens are rejected explicitly.
WITH parsed AS (
  SELECT request_id,
         CASE WHEN json_valid(body) AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)')
              THEN CAST(body AS JSON) END AS j
  FROM predict_requests
), typed AS (
  SELECT request_id, j, json_type(j) AS t,
         json_type(j, '$.humidity') AS th, json_type(j, '$.noise_level') AS tn, json_type(j, '$.temperature') AS tt,
         json_exists(j, '$.humidity') AND json_exists(j, '$.noise_level') AND json_exists(j, '$.temperature') AS complete,
         TRY_CAST(json_extract(j, '$.humidity') AS DOUBLE) AS vh,
         TRY_CAST(json_extract(j, '$.noise_level') AS DOUBLE) AS vn,
         TRY_CAST(json_extract(j, '$.temperature') AS DOUBLE) AS vt
  FROM parsed
)
SELECT request_id,
       CASE WHEN j IS NULL OR t <> 'OBJECT' OR NOT complete
                 THEN 'Invalid input data. Required fields: humidity, noise_level, temperature'
            WHEN th NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR NOT isfinite(vh)
                 THEN 'Invalid value for humidity. It must be a number and not null.'
            WHEN tn NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR NOT isfinite(vn)
                 THEN 'Invalid value for noise_level. It must be a number and not null.'
            WHEN tt NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR NOT isfinite(vt)
                 THEN 'Invalid value for temperature. It must be a number and not null.'
       END AS error
FROM typed
