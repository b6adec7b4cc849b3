WITH entries AS (
    SELECT 'sales_by_category' AS table_name, category AS group_value, event_time, revenue,
           NULL AS session_id
    FROM {{events}} WHERE event_type = 'purchase'
    UNION ALL SELECT 'sales_by_country', country, event_time, revenue, NULL
    FROM {{events}} WHERE event_type = 'purchase'
    UNION ALL SELECT 'device_stats', device, event_time, NULL, session_id FROM {{events}}
    UNION ALL SELECT 'event_type_counts', event_type, event_time, NULL, NULL FROM {{events}})
SELECT table_name, window_start, window_start + INTERVAL 1 MINUTE AS window_end, group_value,
       n::INTEGER AS record_count, TRY_CAST(total AS DECIMAL(14, 2)) AS total_revenue,
       TRY_CAST(sign(total) * (((abs(total) * 200)::HUGEINT + n) // (2 * n)) * 0.01
                AS DECIMAL(14, 2)) AS avg_order_value,
       nullif(sessions, 0)::INTEGER AS unique_sessions
FROM (SELECT table_name, date_trunc('minute', event_time) AS window_start, group_value,
             count(*) AS n, sum(revenue) AS total, count(DISTINCT session_id) AS sessions
      FROM entries GROUP BY ALL)
