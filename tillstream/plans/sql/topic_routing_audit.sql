SELECT event_type, kafka_topic, topic AS expected_topic,
       CASE WHEN topic IS NULL THEN 'unroutable' WHEN topic = kafka_topic THEN 'ok'
            ELSE 'misrouted' END AS verdict,
       count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS type_share
FROM event_log LEFT JOIN {{routes}} USING (event_type)
GROUP BY event_type, kafka_topic, topic
