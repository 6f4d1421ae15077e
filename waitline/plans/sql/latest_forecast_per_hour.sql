-- Newest forecast per ride and forecast time (ties: larger wait, then percentage).
SELECT ride_id, forecasted_time,
       arg_max_null(forecasted_local, (collected_at, wait_time IS NOT NULL, wait_time, percentage IS NOT NULL, percentage, forecasted_local IS NOT NULL, forecasted_local)) AS forecasted_local,
       arg_max_null(wait_time, (collected_at, wait_time IS NOT NULL, wait_time, percentage IS NOT NULL, percentage, forecasted_local IS NOT NULL, forecasted_local)) AS wait_time,
       arg_max_null(percentage, (collected_at, wait_time IS NOT NULL, wait_time, percentage IS NOT NULL, percentage, forecasted_local IS NOT NULL, forecasted_local)) AS percentage,
       max(collected_at) AS collected_at
FROM raw_forecast WHERE ride_id IS NOT NULL AND forecasted_time IS NOT NULL GROUP BY 1, 2
