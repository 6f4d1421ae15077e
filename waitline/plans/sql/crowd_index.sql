-- Percentile rank of each park-day's mean operating wait among that park's days.
WITH d AS (WITH l AS (SELECT w.*, p.park_name, (w.collected_at AT TIME ZONE p.time_zone) AS local_ts FROM raw_wait_times w JOIN parks p ON w.park_id = p.park_id)
SELECT park_name, CAST(local_ts AS DATE) AS local_date, count(DISTINCT ride_id) AS rides_tracked, count(*) AS polls,
       (sign(sum(CASE WHEN status = 'OPERATING' THEN standby_wait END)) * ((2 * abs(sum(CASE WHEN status = 'OPERATING' THEN standby_wait END)) * 1000000 + count(CASE WHEN status = 'OPERATING' THEN standby_wait END)) // (2 * count(CASE WHEN status = 'OPERATING' THEN standby_wait END))) / 1000000.0) AS avg_wait_minutes,
       max(CASE WHEN status = 'OPERATING' THEN standby_wait END) AS peak_wait,
       (count(*) FILTER (WHERE status = 'OPERATING'))::DOUBLE / count(*) AS operating_share
FROM l GROUP BY 1, 2)
SELECT park_name, local_date, avg_wait_minutes,
       CASE WHEN count(*) OVER (PARTITION BY park_name) <= 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY park_name ORDER BY avg_wait_minutes) - 1)::DOUBLE
                 / (count(*) OVER (PARTITION BY park_name) - 1) END AS crowd_index
FROM d WHERE avg_wait_minutes IS NOT NULL
