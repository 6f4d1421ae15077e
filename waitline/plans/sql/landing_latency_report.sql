-- Documents, late documents, largest delay and redeliveries per source and UTC poll date.
WITH d AS (SELECT 'live' AS source, park_id, collected_at, landed_at, body FROM live_payloads
           UNION ALL SELECT 'weather', NULL, collected_at, landed_at, body FROM weather_payloads),
g AS (SELECT source, CAST(collected_at AT TIME ZONE 'UTC' AS DATE) AS collected_date, park_id, collected_at, body,
             count(*) AS n, count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(collected_at) > 3600000000) AS late,
             max(epoch_us(landed_at) - epoch_us(collected_at)) AS max_us
      FROM d GROUP BY 1, 2, 3, 4, 5)
SELECT source, collected_date, sum(n)::BIGINT AS documents, sum(late)::BIGINT AS late_documents,
       CAST(trunc(max(max_us) / 1000000) AS BIGINT) AS max_delay_seconds, sum(n - 1)::BIGINT AS redelivered
FROM g GROUP BY 1, 2
