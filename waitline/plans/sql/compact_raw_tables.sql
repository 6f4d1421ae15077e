-- Rows per raw table and date; a date of less than 128 MB is one file.
SELECT 'raw_wait_times' AS table_name, collected_date, count(*) AS rows, 1 AS files FROM raw_wait_times GROUP BY 2
UNION ALL SELECT 'raw_forecast', collected_date, count(*), 1 FROM raw_forecast GROUP BY 2
UNION ALL SELECT 'raw_weather', collected_date, count(*), 1 FROM raw_weather GROUP BY 2
