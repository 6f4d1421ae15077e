-- Operating polls whose wait rose by at least 30 minutes since the ride's previous operating poll.
WITH d AS (SELECT DISTINCT ride_id, park_id, collected_at, standby_wait FROM
             (SELECT DISTINCT * FROM raw_wait_times WHERE ride_id IS NOT NULL AND status = 'OPERATING' AND standby_wait IS NOT NULL)),
s AS (SELECT *, lag(standby_wait) OVER w AS previous_wait, lag(collected_at) OVER w AS prev_at FROM d
      WINDOW w AS (PARTITION BY ride_id ORDER BY collected_at, standby_wait, park_id NULLS LAST))
SELECT s.ride_id, p.park_name, s.collected_at, s.previous_wait, s.standby_wait,
       floor((epoch_us(s.collected_at) - epoch_us(s.prev_at)) / 60000000)::BIGINT AS minutes_since
FROM s LEFT JOIN parks p ON s.park_id = p.park_id WHERE s.standby_wait - s.previous_wait >= 30
