SELECT topic, partition_id, record_offset, event_time,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       max(event_time) OVER (ORDER BY epoch_us(appended_at) // 10000000
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 MINUTE AS lateness_mark
FROM {{decoded}} WHERE event_time IS NOT NULL
QUALIFY window_end <= lateness_mark
