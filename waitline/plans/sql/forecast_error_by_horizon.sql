-- Bias and mean absolute error of every forecast with an actual, per park and lead hours.
WITH f AS (SELECT *, (date_trunc('hour', forecasted_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS forecast_hour FROM raw_forecast
           WHERE ride_id IS NOT NULL AND forecasted_time IS NOT NULL AND wait_time IS NOT NULL),
a AS (SELECT ride_id, (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS forecast_hour, (sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(standby_wait)) // (2 * count(standby_wait))) / 1000000.0) AS actual_wait FROM raw_wait_times
      WHERE status = 'OPERATING' AND standby_wait IS NOT NULL AND ride_id IS NOT NULL GROUP BY 1, 2),
j AS (SELECT p.park_name, CAST(floor((epoch_us(f.forecast_hour) - epoch_us(f.collected_at)) / 3600000000) AS INTEGER) AS lead_hours,
             f.wait_time - a.actual_wait AS diff
      FROM f JOIN a ON f.ride_id = a.ride_id AND f.forecast_hour = a.forecast_hour LEFT JOIN parks p ON f.park_id = p.park_id)
SELECT park_name, lead_hours, count(*) AS forecasts, avg(diff) AS bias, avg(abs(diff)) AS mae FROM j GROUP BY 1, 2
