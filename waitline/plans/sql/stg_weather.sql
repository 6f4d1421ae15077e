-- Raw weather readings with hour, condition and temperature category.
SELECT *, (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS weather_hour,
       CASE WHEN coalesce(precipitation_mm > 0, false) THEN 'RAINY' WHEN coalesce(weather_code >= 95, false) THEN 'STORMY'
            WHEN coalesce(weather_code >= 61, false) THEN 'DRIZZLE' WHEN coalesce(weather_code >= 3, false) THEN 'CLOUDY'
            ELSE 'CLEAR' END AS weather_condition,
       CASE WHEN coalesce(temperature_f >= 95, false) THEN 'VERY_HOT' WHEN coalesce(temperature_f >= 85, false) THEN 'HOT'
            WHEN coalesce(temperature_f >= 75, false) THEN 'WARM' WHEN coalesce(temperature_f >= 65, false) THEN 'MILD'
            ELSE 'COOL' END AS temp_category
FROM raw_weather
