WITH timed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start
    FROM {{decoded}} WHERE event_time IS NOT NULL)
SELECT 'events' AS table_name, count(*) AS row_count, count(*) AS record_count FROM {{logged}}
UNION ALL
SELECT 'quarantine', count(*), count(*) FROM {{validated}} WHERE reasons <> ''
UNION ALL
SELECT 'sales_by_category', count(DISTINCT (window_start, category)), count(*)
FROM timed WHERE event_type = 'purchase' AND category IS NOT NULL
UNION ALL
SELECT 'sales_by_country', count(DISTINCT (window_start, country)), count(*)
FROM timed WHERE event_type = 'purchase' AND country IS NOT NULL
UNION ALL
SELECT 'device_stats', count(DISTINCT (window_start, device)), count(*)
FROM timed WHERE device IS NOT NULL
UNION ALL
SELECT 'event_type_counts', count(DISTINCT (window_start, event_type)), count(*)
FROM timed WHERE event_type IS NOT NULL
