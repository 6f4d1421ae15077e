-- Local hour with the highest mean operating wait per park and local day.
WITH l AS (SELECT w.*, p.park_name, (w.collected_at AT TIME ZONE p.time_zone) AS local_ts FROM raw_wait_times w JOIN parks p ON w.park_id = p.park_id),
h AS (SELECT park_name, CAST(local_ts AS DATE) AS local_date, CAST(hour(local_ts) AS INTEGER) AS local_hour,
             (sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(standby_wait)) // (2 * count(standby_wait))) / 1000000.0) AS m
      FROM l WHERE status = 'OPERATING' AND standby_wait IS NOT NULL GROUP BY 1, 2, 3)
SELECT park_name, local_date, arg_max(local_hour, (m, -local_hour)) AS peak_hour, max(m) AS peak_avg_wait
FROM h GROUP BY 1, 2
