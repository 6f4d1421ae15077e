-- The headline figures of the park mart as of every whole hour of the history.
WITH runs AS (SELECT unnest(generate_series(min(h) + INTERVAL 1 HOUR, max(h) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS run_at
              FROM (SELECT date_trunc('hour', collected_at AT TIME ZONE 'UTC') AS h FROM raw_wait_times)),
g AS (SELECT date_trunc('hour', collected_at AT TIME ZONE 'UTC') AS h, p.park_name, max(standby_wait) AS peak,
             sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(*)) // (2 * count(*))) / 1000000.0 AS mean
      FROM raw_wait_times w LEFT JOIN parks p ON w.park_id = p.park_id WHERE standby_wait IS NOT NULL GROUP BY 1, 2)
SELECT run_at AT TIME ZONE 'UTC' AS run_at, count(h) AS total_snapshots, avg(mean) AS avg_wait_minutes, max(peak) AS peak_wait_minutes,
       count(DISTINCT park_name) AS parks_tracked
FROM runs LEFT JOIN g ON h >= run_at - INTERVAL 24 HOURS AND h < run_at GROUP BY run_at
