SELECT group_value AS event_type, sum(record_count)::BIGINT AS event_count
FROM {{last_hour_windows}} WHERE table_name = 'event_type_counts'
GROUP BY ALL ORDER BY event_count DESC, event_type
