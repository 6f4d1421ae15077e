-- Each ride's newest row (ties: status, then wait, descending with NULLs last).
SELECT ride_id, m[4] AS ride_name, m[5] AS park_id, m[2] AS status, m[3] AS standby_wait, m[6] AS lightning_lane_state,
       m[1] AS collected_at
FROM (SELECT ride_id, max((collected_at, status, standby_wait, ride_name, park_id, lightning_lane_state)) AS m
      FROM raw_wait_times WHERE ride_id IS NOT NULL GROUP BY 1)
