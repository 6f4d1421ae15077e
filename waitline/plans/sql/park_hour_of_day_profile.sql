-- Operating wait by park, local weekday and local hour.
WITH l AS (SELECT w.*, p.park_name, (w.collected_at AT TIME ZONE p.time_zone) AS local_ts FROM raw_wait_times w JOIN parks p ON w.park_id = p.park_id)
SELECT park_name, strftime(local_ts, '%a') AS day_of_week, CAST(hour(local_ts) AS INTEGER) AS local_hour,
       count(*) AS polls, (sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(standby_wait)) // (2 * count(standby_wait))) / 1000000.0) AS avg_wait_minutes, max(standby_wait) AS max_wait_minutes
FROM l WHERE status = 'OPERATING' AND standby_wait IS NOT NULL GROUP BY 1, 2, 3
