-- Raw wait rows with park name and wait category; no row dropped.
SELECT w.ride_id, w.ride_name, w.park_id, w.status, w.standby_wait, w.lightning_lane_state,
       w.lightning_lane_return_start, w.collected_at, w.collected_date, p.park_name,
       CASE WHEN w.standby_wait IS NULL THEN 'NO_DATA' WHEN w.standby_wait <= 15 THEN 'SHORT'
            WHEN w.standby_wait <= 30 THEN 'MODERATE' WHEN w.standby_wait <= 60 THEN 'LONG'
            ELSE 'VERY_LONG' END AS wait_category
FROM raw_wait_times w LEFT JOIN parks p ON w.park_id = p.park_id
