-- Exactly repeated rows (equal in every column) per raw table and collected date.
WITH g AS (SELECT 'raw_wait_times' AS table_name, collected_date, n FROM (SELECT *, count(*) AS n FROM raw_wait_times GROUP BY ALL)
           UNION ALL SELECT 'raw_forecast', collected_date, n FROM (SELECT *, count(*) AS n FROM raw_forecast GROUP BY ALL)
           UNION ALL SELECT 'raw_weather', collected_date, n FROM (SELECT *, count(*) AS n FROM raw_weather GROUP BY ALL))
SELECT table_name, collected_date, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows, max(n) AS largest_group
FROM g GROUP BY 1, 2
