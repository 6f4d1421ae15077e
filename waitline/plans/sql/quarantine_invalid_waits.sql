-- Every raw wait row with the first rule it breaks (NULL when clean).
SELECT w.*, CASE WHEN w.ride_id IS NULL THEN 'null_ride_id' WHEN w.standby_wait < 0 THEN 'negative_wait'
                 WHEN p.park_id IS NULL THEN 'unknown_park' END AS reason
FROM raw_wait_times w LEFT JOIN parks p ON w.park_id = p.park_id
