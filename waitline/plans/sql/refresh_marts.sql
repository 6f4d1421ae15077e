-- Rows written per mart by one rebuild (cut-off: midnight after the newest loaded day).
SELECT 'mart_wait_times_by_park' AS mart, (SELECT count(*) FROM ({{mart_wait_times_by_park}})) AS row_count
UNION ALL SELECT 'mart_wait_times_by_ride', (SELECT count(*) FROM ({{mart_wait_times_by_ride}}))
UNION ALL SELECT 'mart_weather_vs_wait_times', (SELECT count(*) FROM ({{mart_weather_vs_wait_times}}))
