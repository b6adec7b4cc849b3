SELECT session_id, last(customer_id ORDER BY event_time, log_id) AS customer_id,
       first(device ORDER BY event_time, log_id) AS device,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       first(event_type ORDER BY event_time, log_id) AS entry_type,
       last(event_type ORDER BY event_time, log_id) AS exit_type, count(*) AS event_count,
       count(DISTINCT product_id) FILTER (event_type = 'product_view') AS products_viewed,
       count(revenue) AS order_count, coalesce(sum(revenue), 0) AS revenue
FROM {{events}} GROUP BY session_id
