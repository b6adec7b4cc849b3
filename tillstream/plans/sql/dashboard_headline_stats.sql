SELECT coalesce(sum(total_revenue), 0) AS total_revenue,
       coalesce(sum(record_count), 0)::BIGINT AS total_orders,
       (SELECT count(*) FROM {{events}}
        WHERE event_time >= TIMESTAMP '2025-06-08 23:00:00') AS events_ingested
FROM {{last_hour_windows}} WHERE table_name = 'sales_by_category'
