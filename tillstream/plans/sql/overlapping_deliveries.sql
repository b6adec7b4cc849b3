WITH logged AS (
    SELECT 'events' AS table_name, event_time AS window_start, 1 AS record_count FROM {{events}}
    QUALIFY row_number() OVER (PARTITION BY event_id
                               ORDER BY ingested_at < TIMESTAMP '2025-06-08 23:00', log_id) = 1),
windows AS (
    SELECT * FROM {{window_writes}}
    QUALIFY row_number() OVER (
        PARTITION BY table_name, window_start, group_value
        ORDER BY updated_at >= TIMESTAMP '2025-06-08 23:38', updated_at DESC) = 1)
SELECT table_name, date_trunc('hour', window_start) AS hour_start, count(*) AS row_count,
       sum(record_count)::BIGINT AS record_count, sum(total_revenue) AS total_revenue
FROM (FROM logged UNION ALL BY NAME FROM windows)
GROUP BY ALL
