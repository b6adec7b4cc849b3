SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, category,
       TRY_CAST(total AS DECIMAL(14, 2)) AS total_revenue, orders::INTEGER AS order_count,
       TRY_CAST(sign(total) * (((abs(total) * 200)::HUGEINT + orders) // (2 * orders)) * 0.01
                AS DECIMAL(14, 2)) AS avg_order_value
FROM (SELECT date_trunc('minute', event_time) AS window_start, category,
             sum(price::DECIMAL(28, 2) * quantity) AS total, count(*) AS orders
      FROM {{logged}} WHERE event_type = 'purchase' GROUP BY ALL)
