WITH merged AS (
    SELECT event_id, 'already_stored' AS outcome,
           event_type, customer_id, price, quantity, event_time
    FROM {{events}} QUALIFY log_id = min(log_id) OVER (PARTITION BY event_id)
    UNION ALL
    SELECT lower(event_id), 'inserted', event_type, customer_id, price, quantity, event_time
    FROM {{logged}} WHERE lower(event_id) NOT IN (SELECT event_id FROM event_log))
SELECT event_id, outcome, deliveries, event_type, customer_id, price, quantity, event_time
FROM merged
JOIN (SELECT lower(event_id) AS event_id, count(*) AS deliveries
      FROM {{validated}} WHERE reasons = '' GROUP BY ALL) USING (event_id)
