SELECT sale_day, category,
       row_number() OVER (PARTITION BY sale_day, category
                          ORDER BY total_revenue DESC, product_id)::INTEGER AS product_rank,
       product_id, order_count, units, total_revenue
FROM (SELECT event_time::DATE AS sale_day, category, product_id, count(*) AS order_count,
             sum(quantity)::BIGINT AS units, sum(revenue) AS total_revenue
      FROM {{events}} WHERE event_type = 'purchase' GROUP BY ALL)
QUALIFY product_rank <= 5
