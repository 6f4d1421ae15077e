-- Latest non-empty weather reading per UTC hour with its labels and reading count.
WITH r AS (SELECT *, (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS weather_hour FROM raw_weather
           WHERE coalesce(temperature_f, humidity_pct, precipitation_mm, weather_code, wind_speed_kmh) IS NOT NULL),
b AS (SELECT weather_hour, count(*) AS readings,
             arg_max_null((collected_at, temperature_f, humidity_pct, precipitation_mm, weather_code, wind_speed_kmh),
                          (collected_at, temperature_f IS NOT NULL, temperature_f, humidity_pct IS NOT NULL, humidity_pct, precipitation_mm IS NOT NULL, precipitation_mm, weather_code IS NOT NULL, weather_code, wind_speed_kmh IS NOT NULL, wind_speed_kmh)) AS m
      FROM r GROUP BY 1),
f AS (SELECT weather_hour, readings, m[1] AS collected_at, m[2] AS temperature_f, m[3] AS humidity_pct,
             m[4] AS precipitation_mm, m[5] AS weather_code, m[6] AS wind_speed_kmh FROM b)
SELECT weather_hour, collected_at, temperature_f, humidity_pct, precipitation_mm, weather_code, wind_speed_kmh,
       CASE WHEN coalesce(precipitation_mm > 0, false) THEN 'RAINY' WHEN coalesce(weather_code >= 95, false) THEN 'STORMY'
            WHEN coalesce(weather_code >= 61, false) THEN 'DRIZZLE' WHEN coalesce(weather_code >= 3, false) THEN 'CLOUDY'
            ELSE 'CLEAR' END AS weather_condition,
       CASE WHEN coalesce(temperature_f >= 95, false) THEN 'VERY_HOT' WHEN coalesce(temperature_f >= 85, false) THEN 'HOT'
            WHEN coalesce(temperature_f >= 75, false) THEN 'WARM' WHEN coalesce(temperature_f >= 65, false) THEN 'MILD'
            ELSE 'COOL' END AS temp_category,
       readings
FROM f
