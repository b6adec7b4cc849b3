SELECT TIMESTAMP '2025-06-09' AS evaluated_at, count(*)::DOUBLE AS event_count,
       count(*) < 1 AS alerting
FROM {{events}} WHERE event_time >= TIMESTAMP '2025-06-08 23:55:00'
