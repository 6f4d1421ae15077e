-- One row per liveData element of every parseable live document.
WITH v AS (SELECT payload_id, park_id, collected_at,
                  CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) THEN body END AS j
           FROM live_payloads),
d AS (SELECT payload_id, park_id, collected_at, json_extract(j, '$.liveData[*]') AS ents FROM v WHERE json_type(j, '$.liveData') = 'ARRAY'),
u AS (SELECT payload_id, park_id, collected_at, unnest(range(len(ents))) AS pos, ents FROM d)
SELECT payload_id, park_id, collected_at, CAST(pos AS INTEGER) AS position,
       json_extract_string(ents[pos + 1], '$.id') AS entity_id, json_extract_string(ents[pos + 1], '$.name') AS entity_name,
       json_extract_string(ents[pos + 1], '$.entityType') AS entity_type, json_extract_string(ents[pos + 1], '$.status') AS status
FROM u
