-- Share of polls per paid-lane state per ride and UTC hour, with mean lead minutes.
WITH s AS (SELECT ride_id, (date_trunc('hour', collected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS hour, lightning_lane_state AS state, count(*) AS polls,
                  avg(epoch_us(lightning_lane_return_start) - epoch_us(collected_at)) / 60000000.0 AS mean_lead_minutes
           FROM raw_wait_times WHERE lightning_lane_state IS NOT NULL AND ride_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT ride_id, hour, state, polls, polls / sum(polls) OVER (PARTITION BY ride_id, hour) AS share, mean_lead_minutes FROM s
