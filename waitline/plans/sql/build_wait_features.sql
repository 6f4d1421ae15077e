-- Each ride-hour's mean wait beside earlier waits, the last forecast and the weather known before the hour.
WITH a AS (SELECT ride_id, w.park_id, any_value(time_zone) AS tz, date_trunc('hour', collected_at AT TIME ZONE 'UTC') AS h, avg(standby_wait) AS wait
           FROM raw_wait_times w JOIN parks p ON p.park_id = w.park_id
           WHERE status = 'OPERATING' AND standby_wait IS NOT NULL AND ride_id IS NOT NULL GROUP BY ride_id, w.park_id, h),
f AS (SELECT ride_id, date_trunc('hour', forecasted_time AT TIME ZONE 'UTC') AS h, wait_time FROM raw_forecast
      WHERE ride_id IS NOT NULL AND wait_time IS NOT NULL AND collected_at AT TIME ZONE 'UTC' < date_trunc('hour', forecasted_time AT TIME ZONE 'UTC')
      QUALIFY row_number() OVER (PARTITION BY ride_id, h ORDER BY collected_at DESC, wait_time DESC) = 1),
x AS ({{hourly_weather}})
SELECT a.ride_id, a.park_id, a.h AT TIME ZONE 'UTC' AS hour, a.wait AS actual_wait, b.wait AS hour_ago_wait, c.wait AS day_ago_wait, d.wait AS week_ago_wait,
       f.wait_time AS forecast_wait, x.temperature_f, x.precipitation_mm,
       strftime(timezone(a.tz, a.h AT TIME ZONE 'UTC'), '%a') AS day_of_week, hour(timezone(a.tz, a.h AT TIME ZONE 'UTC')) AS local_hour
FROM a LEFT JOIN a b ON b.ride_id = a.ride_id AND b.park_id = a.park_id AND b.h = a.h - INTERVAL 1 HOUR
LEFT JOIN a c ON c.ride_id = a.ride_id AND c.park_id = a.park_id AND c.h = a.h - INTERVAL 24 HOURS
LEFT JOIN a d ON d.ride_id = a.ride_id AND d.park_id = a.park_id AND d.h = a.h - INTERVAL 168 HOURS
LEFT JOIN f ON f.ride_id = a.ride_id AND f.h = a.h
LEFT JOIN x ON x.weather_hour AT TIME ZONE 'UTC' = a.h - INTERVAL 1 HOUR
