SELECT window_start, window_end, group_value AS device, record_count AS event_count, unique_sessions
FROM {{last_hour_windows}} WHERE table_name = 'device_stats'
ORDER BY window_start DESC, device
