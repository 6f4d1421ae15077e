-- One raw weather row per valid landed weather document.
WITH bad AS (WITH d0 AS (SELECT payload_id, collected_at, body, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
           FROM weather_payloads),
d AS (SELECT payload_id, collected_at, is_obj, CASE WHEN is_obj THEN body END AS j FROM d0),
r AS (SELECT payload_id, collected_at, CASE
        WHEN NOT is_obj THEN 'not_json'
        WHEN coalesce(json_type(j, '$.current'), '') <> 'OBJECT' THEN 'no_current'
        WHEN json_type(j, '$.current.temperature_2m') IS NULL OR json_type(j, '$.current.relative_humidity_2m') IS NULL
          OR json_type(j, '$.current.precipitation') IS NULL OR json_type(j, '$.current.weather_code') IS NULL
          OR json_type(j, '$.current.wind_speed_10m') IS NULL THEN 'missing_field'
        WHEN json_type(j, '$.current.temperature_2m') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(j, '$.current.precipitation') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
          OR json_type(j, '$.current.wind_speed_10m') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') OR json_type(j, '$.current.relative_humidity_2m') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
          OR json_type(j, '$.current.weather_code') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'bad_number' END AS reason
      FROM d)
SELECT * FROM r WHERE reason IS NOT NULL)
SELECT payload_id, collected_at,
       CAST(json_extract(body, '$.current.temperature_2m') AS DOUBLE) AS temperature_f,
       CAST(json_extract(body, '$.current.relative_humidity_2m') AS INTEGER) AS humidity_pct,
       CAST(json_extract(body, '$.current.precipitation') AS DOUBLE) AS precipitation_mm,
       CAST(json_extract(body, '$.current.weather_code') AS INTEGER) AS weather_code,
       CAST(json_extract(body, '$.current.wind_speed_10m') AS DOUBLE) AS wind_speed_kmh,
       CAST(collected_at AT TIME ZONE 'UTC' AS DATE) AS collected_date
FROM (SELECT * FROM weather_payloads WHERE payload_id NOT IN (SELECT payload_id FROM bad))
