-- Wait rows older than four weeks, per park, ride, name, status and hour.
SELECT park_id, ride_id, ride_name, status, date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS polls,
       count(standby_wait) AS reported_polls, sum(standby_wait) AS wait_sum, min(standby_wait) AS min_wait, max(standby_wait) AS max_wait
FROM raw_wait_times
WHERE collected_at < (SELECT (max(collected_date) - 27)::TIMESTAMP AT TIME ZONE 'UTC' FROM raw_wait_times) GROUP BY ALL
