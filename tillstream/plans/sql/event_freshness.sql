SELECT kafka_topic, max(event_time) AS latest_event_time,
       (epoch_us(TIMESTAMP '2025-06-09') - epoch_us(max(event_time))) / 1e6 AS age_seconds,
       coalesce(age_seconds < 120, false) AS is_fresh
FROM (SELECT kafka_topic, event_time FROM {{events}}
      UNION ALL
      SELECT unnest(['user-events', 'orders', 'payments', 'inventory', 'notifications']), NULL)
GROUP BY kafka_topic
