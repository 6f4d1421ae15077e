-- Per ride and local day: operating poll statistics.
WITH l AS (SELECT w.*, p.park_name, (w.collected_at AT TIME ZONE p.time_zone) AS local_ts FROM raw_wait_times w JOIN parks p ON w.park_id = p.park_id)
SELECT ride_id, CAST(local_ts AS DATE) AS local_date, max(park_name) AS park_name, count(*) AS polls,
       (sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(standby_wait)) // (2 * count(standby_wait))) / 1000000.0) AS avg_wait_minutes, max(standby_wait) AS max_wait_minutes,
       min(standby_wait) AS min_wait_minutes, count(*) FILTER (WHERE standby_wait > 60) AS very_long_polls
FROM l WHERE status = 'OPERATING' AND standby_wait IS NOT NULL AND ride_id IS NOT NULL GROUP BY 1, 2
