-- Operating waits per UTC hour and park over all history.
WITH stg AS (SELECT w.*, p.park_name FROM raw_wait_times w LEFT JOIN parks p ON w.park_id = p.park_id)
SELECT (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS wait_hour, park_name, (sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(standby_wait)) // (2 * count(standby_wait))) / 1000000.0) AS avg_wait_minutes,
       max(standby_wait) AS max_wait_minutes, count(DISTINCT ride_id) AS rides_tracked
FROM stg WHERE standby_wait IS NOT NULL AND status = 'OPERATING'
GROUP BY 1, 2
