-- Hourly temperature beside mean wait for the first park by name, rows with a missing figure dropped.
SELECT wait_hour, temperature_f, avg_wait_minutes
FROM ({{mart_weather_vs_wait_times}})
WHERE park_name = (SELECT min(park_name) FROM parks)
  AND wait_hour IS NOT NULL AND temperature_f IS NOT NULL AND avg_wait_minutes IS NOT NULL
