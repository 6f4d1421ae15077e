-- Forecast versions per ride and forecast time, with first/last wait and changes.
WITH d AS (SELECT DISTINCT * FROM raw_forecast WHERE ride_id IS NOT NULL AND forecasted_time IS NOT NULL),
v AS (SELECT ride_id, forecasted_time, collected_at, max(wait_time) AS wait_time FROM d GROUP BY 1, 2, 3),
c AS (SELECT *, CASE WHEN lag(collected_at) OVER w IS NULL THEN 0
                     WHEN wait_time IS NOT DISTINCT FROM lag(wait_time) OVER w THEN 0 ELSE 1 END AS changed
      FROM v WINDOW w AS (PARTITION BY ride_id, forecasted_time ORDER BY collected_at))
SELECT ride_id, forecasted_time, count(*) AS versions, arg_min_null(wait_time, collected_at) AS first_wait,
       arg_max_null(wait_time, collected_at) AS last_wait, sum(changed)::BIGINT AS changes
FROM c GROUP BY 1, 2
