-- Weather on the first row of the newest wait hour of the weather mart.
WITH m AS (SELECT * FROM (WITH stg AS (SELECT w.*, p.park_name FROM raw_wait_times w LEFT JOIN parks p ON w.park_id = p.park_id),
h AS (SELECT (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS wait_hour, park_name, (sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(standby_wait)) // (2 * count(standby_wait))) / 1000000.0) AS avg_wait_minutes,
             max(standby_wait) AS max_wait_minutes, count(DISTINCT ride_id) AS rides_tracked
      FROM stg WHERE standby_wait IS NOT NULL AND status = 'OPERATING' GROUP BY 1, 2),
wx AS (
SELECT *, (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS weather_hour,
       CASE WHEN coalesce(precipitation_mm > 0, false) THEN 'RAINY' WHEN coalesce(weather_code >= 95, false) THEN 'STORMY'
            WHEN coalesce(weather_code >= 61, false) THEN 'DRIZZLE' WHEN coalesce(weather_code >= 3, false) THEN 'CLOUDY'
            ELSE 'CLEAR' END AS weather_condition,
       CASE WHEN coalesce(temperature_f >= 95, false) THEN 'VERY_HOT' WHEN coalesce(temperature_f >= 85, false) THEN 'HOT'
            WHEN coalesce(temperature_f >= 75, false) THEN 'WARM' WHEN coalesce(temperature_f >= 65, false) THEN 'MILD'
            ELSE 'COOL' END AS temp_category
FROM raw_weather)
SELECT h.*, wx.temperature_f, wx.humidity_pct, wx.precipitation_mm, wx.weather_condition, wx.temp_category,
       wx.wind_speed_kmh
FROM h LEFT JOIN wx ON h.wait_hour = wx.weather_hour))
SELECT temperature_f, humidity_pct, weather_condition, precipitation_mm FROM m
ORDER BY wait_hour DESC, park_name ASC NULLS LAST, temperature_f ASC NULLS LAST, humidity_pct ASC NULLS LAST,
         weather_condition ASC NULLS LAST, precipitation_mm ASC NULLS LAST
LIMIT 1
