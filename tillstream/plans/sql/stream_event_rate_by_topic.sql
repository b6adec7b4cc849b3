SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, topic,
       count(*) AS event_count, count(*) / 300 AS events_per_second
FROM (SELECT topic, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
      FROM {{decoded}} WHERE event_time IS NOT NULL)
GROUP BY ALL
