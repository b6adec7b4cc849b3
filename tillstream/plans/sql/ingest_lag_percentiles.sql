SELECT ingest_day, kafka_topic, len(lags) AS event_count,
       lags[(50 * len(lags) + 99) // 100] AS p50_micros,
       lags[(95 * len(lags) + 99) // 100] AS p95_micros,
       lags[(99 * len(lags) + 99) // 100] AS p99_micros,
       lags[-1] AS max_micros, over_two_minutes
FROM (SELECT ingested_at::DATE AS ingest_day, kafka_topic,
             list_sort(list(epoch_us(ingested_at) - epoch_us(event_time))) AS lags,
             count(*) FILTER (ingested_at > event_time + INTERVAL 2 MINUTE) AS over_two_minutes
      FROM {{events}} GROUP BY ALL)
