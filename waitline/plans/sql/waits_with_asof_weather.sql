-- Each operating poll with the latest reading at or before it, within 90 minutes.
WITH w AS (SELECT collected_at AS weather_at, arg_max_null(temperature_f, (temperature_f IS NOT NULL, temperature_f, precipitation_mm IS NOT NULL, precipitation_mm, weather_code IS NOT NULL, weather_code)) AS temperature_f,
                  arg_max_null(precipitation_mm, (temperature_f IS NOT NULL, temperature_f, precipitation_mm IS NOT NULL, precipitation_mm, weather_code IS NOT NULL, weather_code)) AS precipitation_mm,
                  arg_max_null(weather_code, (temperature_f IS NOT NULL, temperature_f, precipitation_mm IS NOT NULL, precipitation_mm, weather_code IS NOT NULL, weather_code)) AS weather_code
           FROM raw_weather GROUP BY 1),
p AS (SELECT ride_id, park_id, collected_at, standby_wait FROM raw_wait_times WHERE status = 'OPERATING' AND standby_wait IS NOT NULL)
SELECT p.ride_id, p.park_id, p.collected_at, p.standby_wait,
       CASE WHEN w.weather_at >= p.collected_at - INTERVAL 90 MINUTES THEN w.weather_at END AS weather_at,
       CASE WHEN w.weather_at >= p.collected_at - INTERVAL 90 MINUTES THEN w.temperature_f END AS temperature_f,
       CASE WHEN w.weather_at >= p.collected_at - INTERVAL 90 MINUTES THEN w.precipitation_mm END AS precipitation_mm,
       CASE WHEN w.weather_at >= p.collected_at - INTERVAL 90 MINUTES THEN w.weather_code END AS weather_code
FROM p ASOF LEFT JOIN w ON p.collected_at >= w.weather_at
