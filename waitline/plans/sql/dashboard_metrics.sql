-- Dashboard headline figures as display labels, one row per metric (half-even rounding; NULL input, NULL label).
WITH m AS (SELECT * FROM ({{mart_wait_times_by_park}})),
k AS (SELECT count(*) AS n,
             sum(CAST(round(avg_wait_minutes * 1000000) AS BIGINT)) / count(avg_wait_minutes) / 1000000.0 AS mean,
             max(max_wait_minutes) AS peak, count(DISTINCT park_name) AS parks
      FROM m),
l AS (SELECT * FROM ({{latest_conditions}})),
w AS (SELECT (SELECT temperature_f FROM l) AS t, (SELECT humidity_pct FROM l) AS h,
             (SELECT weather_condition FROM l) AS c, (SELECT precipitation_mm FROM l) AS p)
SELECT 'total_snapshots' AS metric, format('{:,}', n) AS value FROM k
UNION ALL SELECT 'avg_wait', CAST(CAST(round_even(mean, 0) AS BIGINT) AS VARCHAR) || ' min' FROM k
UNION ALL SELECT 'peak_wait', CAST(CAST(peak AS BIGINT) AS VARCHAR) || ' min' FROM k
UNION ALL SELECT 'parks_tracked', CAST(parks AS VARCHAR) FROM k
UNION ALL SELECT 'temperature', CAST(CAST(round_even(t, 0) AS BIGINT) AS VARCHAR) || '°F' FROM w
UNION ALL SELECT 'humidity', CAST(h AS VARCHAR) || '%' FROM w
UNION ALL SELECT 'conditions', c FROM w
UNION ALL SELECT 'precipitation', CASE WHEN p IS NOT NULL THEN format('{:,.1f}', p) || 'mm' END FROM w
