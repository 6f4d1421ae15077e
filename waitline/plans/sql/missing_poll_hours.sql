-- Directory parks x UTC hours of the span without any wait row.
WITH span AS (SELECT min((date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')) AS lo, max((date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')) AS hi FROM raw_wait_times),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span),
seen AS (SELECT DISTINCT park_id, (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS hour FROM raw_wait_times)
SELECT p.park_id, p.park_name, h.hour FROM parks p CROSS JOIN hours h
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.park_id = p.park_id AND s.hour = h.hour)
