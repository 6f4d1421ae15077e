-- Status changes between consecutive polls of each ride, per park and status pair.
WITH d AS (SELECT DISTINCT * FROM raw_wait_times WHERE ride_id IS NOT NULL),
s AS (SELECT ride_id, park_id, coalesce(status, 'NULL') AS state,
             lag(coalesce(status, 'NULL')) OVER (PARTITION BY ride_id ORDER BY collected_at, status IS NULL, coalesce(status, 'NULL'), park_id) AS prev_state
      FROM d)
SELECT p.park_name, prev_state AS from_status, state AS to_status, count(*) AS transitions, count(DISTINCT ride_id) AS rides
FROM s LEFT JOIN parks p ON s.park_id = p.park_id WHERE prev_state IS NOT NULL AND prev_state <> state GROUP BY 1, 2, 3
