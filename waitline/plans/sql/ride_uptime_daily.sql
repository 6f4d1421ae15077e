-- Operating share of polls within local 09:00-22:00 per ride and local day.
WITH l AS (SELECT w.*, (w.collected_at AT TIME ZONE p.time_zone) AS local_ts FROM raw_wait_times w JOIN parks p ON w.park_id = p.park_id)
SELECT ride_id, CAST(local_ts AS DATE) AS local_date, count(*) AS polls,
       count(*) FILTER (WHERE status = 'OPERATING') AS operating, count(*) FILTER (WHERE status = 'DOWN') AS down,
       (count(*) FILTER (WHERE status = 'OPERATING'))::DOUBLE / count(*) AS uptime
FROM l WHERE ride_id IS NOT NULL AND CAST(local_ts AS TIME) >= TIME '09:00:00' AND CAST(local_ts AS TIME) < TIME '22:00:00'
GROUP BY 1, 2
