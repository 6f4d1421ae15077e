-- Raw wait rows replayed from the whole landing: each document equal in park, poll time and body once
-- (the lowest payload id), validity judged per document.
SELECT f.* EXCLUDE (payload_id)
FROM ({{flatten_wait_times}}) f
WHERE f.payload_id IN (SELECT min(payload_id) FROM live_payloads GROUP BY park_id, collected_at, body)
