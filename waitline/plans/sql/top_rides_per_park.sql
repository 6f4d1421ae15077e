-- Three rides with the highest mean operating wait per park over all history.
WITH stg AS (SELECT w.*, p.park_name FROM raw_wait_times w LEFT JOIN parks p ON w.park_id = p.park_id),
r AS (SELECT park_name, ride_id, (sign(sum(standby_wait)) * ((2 * abs(sum(standby_wait)) * 1000000 + count(standby_wait)) // (2 * count(standby_wait))) / 1000000.0) AS avg_wait_minutes, count(*) AS polls FROM stg
      WHERE status = 'OPERATING' AND standby_wait IS NOT NULL AND ride_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY park_name ORDER BY avg_wait_minutes DESC, ride_id) AS INTEGER) AS rank FROM r)
SELECT park_name, rank, ride_id, avg_wait_minutes, polls FROM k WHERE rank <= 3
