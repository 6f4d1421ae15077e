-- Ten rides with the highest mean operating wait over the lookback.
WITH m AS (SELECT * FROM (WITH stg AS (SELECT w.*, p.park_name FROM raw_wait_times w LEFT JOIN parks p ON w.park_id = p.park_id)
SELECT ride_id, ride_name, park_name, count(*) AS total_snapshots, (sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(standby_wait)) // (2 * count(standby_wait))) / 1000000.0) AS avg_wait_minutes,
       max(standby_wait) AS max_wait_minutes, min(standby_wait) AS min_wait_minutes,
       count(*) FILTER (WHERE standby_wait > 60) AS very_long_wait_count
FROM stg
WHERE standby_wait IS NOT NULL AND status = 'OPERATING' AND collected_at >= (SELECT (max(collected_date) + 1)::TIMESTAMP AT TIME ZONE 'UTC' FROM raw_wait_times) - INTERVAL 24 HOURS
GROUP BY 1, 2, 3))
SELECT CAST(row_number() OVER (ORDER BY avg_wait_minutes DESC, ride_id ASC NULLS LAST, ride_name ASC NULLS LAST,
                                park_name ASC NULLS LAST) AS INTEGER) AS rank,
       ride_name, park_name, avg_wait_minutes, max_wait_minutes
FROM m ORDER BY avg_wait_minutes DESC, ride_id ASC NULLS LAST, ride_name ASC NULLS LAST, park_name ASC NULLS LAST
LIMIT 10
