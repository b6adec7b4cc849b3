SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS event_count
FROM {{events}} WHERE event_time >= TIMESTAMP '2025-06-08 23:00:00'
GROUP BY ALL ORDER BY minute_start
