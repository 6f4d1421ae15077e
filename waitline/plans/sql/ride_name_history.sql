-- Validity intervals of each ride's names, one row per run of equal names.
WITH r AS (SELECT ride_id, ride_name, collected_at,
                  row_number() OVER (PARTITION BY ride_id ORDER BY collected_at, ride_name) AS seq,
                  lag(ride_name) OVER (PARTITION BY ride_id ORDER BY collected_at, ride_name) AS prev_name,
                  count(*) OVER (PARTITION BY ride_id) AS total
           FROM raw_wait_times WHERE ride_id IS NOT NULL AND ride_name IS NOT NULL),
s AS (SELECT * FROM r WHERE prev_name IS NULL OR prev_name <> ride_name),
n AS (SELECT *, lead(collected_at) OVER (PARTITION BY ride_id ORDER BY seq) AS valid_to,
             lead(seq) OVER (PARTITION BY ride_id ORDER BY seq) AS next_seq FROM s)
SELECT ride_id, ride_name, collected_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       coalesce(next_seq - seq, total - seq + 1) AS polls
FROM n
