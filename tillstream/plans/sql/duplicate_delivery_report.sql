SELECT lower(event_id) AS event_id, count(*) AS deliveries,
       count(DISTINCT payload) AS distinct_payloads, count(DISTINCT topic) AS topic_count,
       min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at
FROM {{decoded}} WHERE event_id IS NOT NULL
GROUP BY ALL HAVING deliveries > 1
