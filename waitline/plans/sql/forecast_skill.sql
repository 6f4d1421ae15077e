-- Error of the last forecast before each ride-hour beside that of the wait a week earlier, per park.
WITH f AS (SELECT *, date_trunc('hour', forecasted_time AT TIME ZONE 'UTC') AS h FROM raw_forecast
           WHERE ride_id IS NOT NULL AND forecasted_time IS NOT NULL AND wait_time IS NOT NULL),
last AS (SELECT * FROM f WHERE collected_at AT TIME ZONE 'UTC' < h
         QUALIFY row_number() OVER (PARTITION BY ride_id, h ORDER BY collected_at DESC, wait_time DESC, park_id) = 1),
a AS (SELECT ride_id, date_trunc('hour', collected_at AT TIME ZONE 'UTC') AS h, avg(standby_wait) AS wait FROM raw_wait_times
      WHERE status = 'OPERATING' AND standby_wait IS NOT NULL AND ride_id IS NOT NULL GROUP BY 1, 2)
SELECT park_name, count(*) AS ride_hours, avg(abs(last.wait_time - a.wait)) AS forecast_mae, avg(abs(b.wait - a.wait)) AS last_week_mae,
       CASE WHEN avg(abs(b.wait - a.wait)) <> 0 THEN 1 - avg(abs(last.wait_time - a.wait)) / avg(abs(b.wait - a.wait)) END AS skill
FROM last JOIN a ON a.ride_id = last.ride_id AND a.h = last.h
JOIN a b ON b.ride_id = last.ride_id AND b.h = last.h - INTERVAL 168 HOURS
LEFT JOIN parks p ON p.park_id = last.park_id GROUP BY 1
