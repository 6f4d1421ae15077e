-- Last forecast made before each hour against the hour's mean operating wait, per ride.
WITH f AS (SELECT *, (date_trunc('hour', forecasted_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS forecast_hour FROM raw_forecast
           WHERE ride_id IS NOT NULL AND forecasted_time IS NOT NULL AND wait_time IS NOT NULL),
last AS (SELECT ride_id, forecast_hour, arg_max(wait_time, (collected_at, wait_time, park_id)) AS forecast_wait,
                arg_max(park_id, (collected_at, wait_time, park_id)) AS park_id, max(collected_at) AS made_at
         FROM f WHERE collected_at < forecast_hour GROUP BY 1, 2),
a AS (SELECT ride_id, (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS forecast_hour, (sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(standby_wait)) // (2 * count(standby_wait))) / 1000000.0) AS actual_wait FROM raw_wait_times
      WHERE status = 'OPERATING' AND standby_wait IS NOT NULL AND ride_id IS NOT NULL GROUP BY 1, 2)
SELECT last.ride_id, p.park_name, last.forecast_hour, last.forecast_wait, a.actual_wait,
       last.forecast_wait - a.actual_wait AS error,
       CAST(floor((epoch_us(last.forecast_hour) - epoch_us(last.made_at)) / 3600000000) AS INTEGER) AS lead_hours
FROM last JOIN a ON last.ride_id = a.ride_id AND last.forecast_hour = a.forecast_hour
LEFT JOIN parks p ON last.park_id = p.park_id
