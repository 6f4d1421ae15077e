-- Runs of consecutive DOWN polls per ride with start, end and length.
WITH polls AS (SELECT ride_id, collected_at, bool_or(coalesce(status = 'DOWN', false)) AS down, min(park_id) AS park_id
               FROM raw_wait_times WHERE ride_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY collected_at) AS seq,
             coalesce(lag(down) OVER (PARTITION BY ride_id ORDER BY collected_at), false) AS prev_down,
             count(*) OVER (PARTITION BY ride_id) AS total FROM polls),
e AS (SELECT * FROM s WHERE down <> prev_down),
p AS (SELECT *, lead(collected_at) OVER (PARTITION BY ride_id ORDER BY seq) AS ended_at,
             lead(seq) OVER (PARTITION BY ride_id ORDER BY seq) AS end_seq FROM e)
SELECT p.ride_id, k.park_name, p.collected_at AS started_at, p.ended_at, coalesce(end_seq - seq, total - seq + 1) AS down_polls
FROM p LEFT JOIN parks k ON p.park_id = k.park_id WHERE p.down
