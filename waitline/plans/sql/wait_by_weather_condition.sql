-- Hourly operating waits joined to one reading per hour, by condition and temperature band.
WITH stg AS (SELECT w.*, p.park_name FROM raw_wait_times w LEFT JOIN parks p ON w.park_id = p.park_id), h AS (SELECT (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS wait_hour, park_name, (sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(standby_wait)) // (2 * count(standby_wait))) / 1000000.0) AS avg_wait_minutes, max(standby_wait) AS max_wait_minutes FROM stg WHERE standby_wait IS NOT NULL AND status = 'OPERATING' GROUP BY 1, 2), hw AS (SELECT (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS weather_hour, arg_max_null(temperature_f, (collected_at, coalesce(temperature_f, -1e300))) AS temperature_f, arg_max_null(precipitation_mm, (collected_at, coalesce(temperature_f, -1e300))) AS precipitation_mm, arg_max_null(weather_code, (collected_at, coalesce(temperature_f, -1e300))) AS weather_code FROM raw_weather WHERE coalesce(temperature_f, humidity_pct, precipitation_mm, weather_code, wind_speed_kmh) IS NOT NULL GROUP BY 1)
SELECT park_name, CASE WHEN coalesce(precipitation_mm > 0, false) THEN 'RAINY' WHEN coalesce(weather_code >= 95, false) THEN 'STORMY' WHEN coalesce(weather_code >= 61, false) THEN 'DRIZZLE' WHEN coalesce(weather_code >= 3, false) THEN 'CLOUDY' ELSE 'CLEAR' END AS weather_condition, CASE WHEN coalesce(temperature_f >= 95, false) THEN 'VERY_HOT' WHEN coalesce(temperature_f >= 85, false) THEN 'HOT' WHEN coalesce(temperature_f >= 75, false) THEN 'WARM' WHEN coalesce(temperature_f >= 65, false) THEN 'MILD' ELSE 'COOL' END AS temp_category, count(*) AS hours,
       avg(avg_wait_minutes) AS avg_wait_minutes, max(max_wait_minutes) AS max_wait_minutes
FROM h JOIN hw ON h.wait_hour = hw.weather_hour GROUP BY 1, 2, 3
