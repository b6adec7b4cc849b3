SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INTEGER
           AS revenue_score
FROM (SELECT customer_id, max(event_time) AS last_order_at, count(*) AS order_count,
             sum(revenue) AS total_revenue
      FROM {{events}} WHERE event_type = 'purchase' GROUP BY ALL)
