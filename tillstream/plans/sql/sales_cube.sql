SELECT *,
       (sign(total_revenue) * (((abs(total_revenue) * 200)::HUGEINT + order_count)
                               // (2 * order_count)) * 0.01)::DECIMAL(38, 2) AS avg_order_value
FROM (SELECT category, country, device, payment_method, count(*) AS order_count,
             count(DISTINCT customer_id) AS buyer_count, sum(revenue) AS total_revenue
      FROM {{events}} WHERE event_type = 'purchase'
      GROUP BY CUBE (category, country, device, payment_method) HAVING order_count > 0)
