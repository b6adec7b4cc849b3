SELECT table_name, count(*) FILTER (dated < TIMESTAMP '2025-05-10') AS deleted_rows,
       count(*) FILTER (dated >= TIMESTAMP '2025-05-10') AS kept_rows,
       min(dated) FILTER (dated >= TIMESTAMP '2025-05-10') AS oldest_kept
FROM (SELECT 'events' AS table_name, event_time AS dated FROM {{events}}
      UNION ALL SELECT table_name, window_start FROM {{windows}}
      UNION ALL SELECT unnest(['events', 'sales_by_category', 'sales_by_country', 'device_stats',
                               'event_type_counts']), NULL)
GROUP BY ALL
