-- Raw forecast rows with park name, UTC forecast hour and local weekday/hour.
SELECT f.ride_id, f.ride_name, f.park_id, f.forecasted_time, f.wait_time, f.percentage, f.collected_at,
       p.park_name, (date_trunc('hour', f.forecasted_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS forecast_hour,
       strftime(f.forecasted_local, '%a') AS day_of_week, CAST(hour(f.forecasted_local) AS INTEGER) AS hour_of_day
FROM raw_forecast f LEFT JOIN parks p ON f.park_id = p.park_id
