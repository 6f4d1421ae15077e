-- One row per ride: newest name and park, first/last sighting and poll counts.
WITH r AS (SELECT * FROM raw_wait_times WHERE ride_id IS NOT NULL),
c AS (SELECT ride_id,
             min(CASE WHEN ride_name IS NOT NULL THEN (-epoch_us(collected_at), ride_name) END)[2] AS latest_name,
             min((-epoch_us(collected_at), park_id))[2] AS park_id,
             min(collected_at) AS first_seen, max(collected_at) AS last_seen, count(*) AS polls,
             count(*) FILTER (WHERE status = 'OPERATING') AS operating_polls, count(DISTINCT ride_name) AS names
      FROM r GROUP BY 1)
SELECT c.ride_id, c.latest_name, c.park_id, p.park_name, c.first_seen, c.last_seen, c.polls, c.operating_polls, c.names
FROM c LEFT JOIN parks p ON c.park_id = p.park_id
