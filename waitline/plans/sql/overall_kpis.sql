-- Headline figures over the park mart.
WITH m AS (SELECT * FROM (WITH stg AS (SELECT w.*, p.park_name FROM raw_wait_times w LEFT JOIN parks p ON w.park_id = p.park_id)
SELECT park_name, (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS hour_collected, count(DISTINCT ride_id) AS total_rides,
       (sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(standby_wait)) // (2 * count(standby_wait))) / 1000000.0) AS avg_wait_minutes, max(standby_wait) AS max_wait_minutes,
       min(standby_wait) AS min_wait_minutes,
       count(*) FILTER (WHERE status = 'OPERATING') AS rides_operating,
       count(*) FILTER (WHERE status = 'CLOSED') AS rides_closed
FROM stg
WHERE standby_wait IS NOT NULL AND collected_at >= (SELECT (max(collected_date) + 1)::TIMESTAMP AT TIME ZONE 'UTC' FROM raw_wait_times) - INTERVAL 24 HOURS
GROUP BY 1, 2))
SELECT count(*) AS total_snapshots, avg(avg_wait_minutes) AS avg_wait_minutes, max(max_wait_minutes) AS peak_wait_minutes,
       count(DISTINCT park_name) AS parks_tracked
FROM m
