SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       event_type, count(*)::INTEGER AS event_count
FROM {{decoded}} WHERE event_time IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL
