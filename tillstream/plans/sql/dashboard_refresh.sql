WITH recent AS {{last_hour_windows}},
events AS (SELECT * FROM {{events}} WHERE event_time >= TIMESTAMP '2025-06-08 23:00:00'),
cells (panel, group_value, bucket_start, figure) AS (
    SELECT 'total_revenue', NULL, NULL, sum(total_revenue)
    FROM recent WHERE table_name = 'sales_by_category'
    UNION ALL SELECT 'orders', NULL, NULL, sum(record_count)::BIGINT
    FROM recent WHERE table_name = 'sales_by_category'
    UNION ALL SELECT 'events_ingested', NULL, NULL, count(*) FROM events
    UNION ALL SELECT replace(table_name, 'sales', 'revenue'), group_value, NULL, sum(total_revenue)
    FROM recent WHERE table_name IN ('sales_by_category', 'sales_by_country') GROUP BY 1, 2
    UNION ALL SELECT 'event_funnel', group_value, NULL, sum(record_count)::BIGINT
    FROM recent WHERE table_name = 'event_type_counts' GROUP BY 2
    UNION ALL SELECT 'revenue_over_time', NULL, window_start, sum(total_revenue) FROM {{windows}}
    WHERE table_name = 'sales_by_category' AND window_start >= TIMESTAMP '2025-06-08 18:00:00'
    GROUP BY 3
    UNION ALL SELECT 'events_per_minute', NULL, date_trunc('minute', event_time), count(*)
    FROM events GROUP BY 3)
SELECT panel, coalesce(group_value, '') AS group_value,
       coalesce(bucket_start, TIMESTAMP '2025-06-09') AS bucket_start,
       coalesce(figure, 0)::DECIMAL(38, 2) AS figure
FROM cells
