-- Operating polls more than three sample deviations from the ride's local-hour mean.
WITH l AS (SELECT w.ride_id, w.collected_at, w.standby_wait, hour(w.collected_at AT TIME ZONE p.time_zone) AS local_hour
           FROM raw_wait_times w JOIN parks p ON w.park_id = p.park_id
           WHERE w.status = 'OPERATING' AND w.standby_wait IS NOT NULL AND w.ride_id IS NOT NULL),
s AS (SELECT ride_id, local_hour, count(*) AS n, avg(standby_wait) AS expected, stddev_samp(standby_wait) AS sd
      FROM l GROUP BY 1, 2 HAVING count(*) >= 10 AND stddev_samp(standby_wait) > 0)
SELECT l.ride_id, l.collected_at, l.standby_wait, s.expected, (l.standby_wait - s.expected) / s.sd AS z
FROM l JOIN s ON l.ride_id = s.ride_id AND l.local_hour = s.local_hour
WHERE abs(l.standby_wait - s.expected) > 3 * s.sd
