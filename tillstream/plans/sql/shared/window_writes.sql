-- All writes to the four window tables, under common column names.
SELECT table_name, make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end,
       coalesce(category, country, device, event_type) AS group_value,
       coalesce(order_count, event_count) AS record_count, total_revenue, avg_order_value,
       unique_sessions, make_timestamp(epoch_us(updated_at)) AS updated_at
FROM (SELECT 'sales_by_category' AS table_name, * FROM category_upserts
      UNION ALL BY NAME SELECT 'sales_by_country' AS table_name, * FROM country_upserts
      UNION ALL BY NAME SELECT 'device_stats' AS table_name, * FROM device_upserts
      UNION ALL BY NAME SELECT 'event_type_counts' AS table_name, * FROM event_type_upserts)
