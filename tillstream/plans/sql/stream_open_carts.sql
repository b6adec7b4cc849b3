SELECT session_id, product_id,
       sum(quantity::BIGINT * if(event_type = 'add_to_cart', 1, -1))::BIGINT AS units,
       max(event_time) AS last_change_at
FROM (SELECT DISTINCT event_id, event_type, session_id, product_id, quantity, event_time
      FROM {{decoded}} WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase'))
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL HAVING units > 0
