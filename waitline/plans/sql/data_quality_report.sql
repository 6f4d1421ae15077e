-- Daily rule-break counts of the raw wait table.
WITH g AS (SELECT *, count(*) AS n FROM raw_wait_times GROUP BY ALL),
k AS (SELECT g.*, p.park_id IS NOT NULL AS known FROM g LEFT JOIN parks p ON g.park_id = p.park_id)
SELECT collected_date, sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE ride_id IS NULL), 0)::BIGINT AS null_ride_ids,
       coalesce(sum(n) FILTER (WHERE ride_name IS NULL), 0)::BIGINT AS null_ride_names,
       coalesce(sum(n) FILTER (WHERE standby_wait < 0), 0)::BIGINT AS negative_waits,
       coalesce(sum(n) FILTER (WHERE NOT known), 0)::BIGINT AS unknown_parks,
       coalesce(sum(n) FILTER (WHERE status IS NULL), 0)::BIGINT AS null_status,
       sum(n - 1)::BIGINT AS repeated_rows,
       coalesce(sum(n) FILTER (WHERE status = 'OPERATING' AND standby_wait IS NULL), 0)::BIGINT AS operating_without_wait
FROM k GROUP BY 1
