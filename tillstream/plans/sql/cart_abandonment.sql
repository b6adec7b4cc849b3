SELECT product_id, count(*) AS carted_sessions,
       count(*) FILTER (last_type = 'purchase') AS bought_sessions,
       count(*) FILTER (last_type = 'remove_from_cart') AS removed_sessions,
       count(*) FILTER (last_type = 'add_to_cart') AS abandoned_sessions,
       abandoned_sessions / carted_sessions AS abandonment_rate,
       coalesce(sum(last_amount) FILTER (last_type = 'add_to_cart'), 0) AS abandoned_value
FROM (SELECT product_id, last(event_type ORDER BY event_time, log_id) AS last_type,
             last(line_value ORDER BY event_time, log_id) AS last_amount
      FROM {{events}} WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
      GROUP BY session_id, product_id HAVING bool_or(event_type = 'add_to_cart'))
GROUP BY product_id
