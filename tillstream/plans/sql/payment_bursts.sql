SELECT event_id, customer_id, event_time, count(*) OVER recent AS payment_count,
       sum(line_value) OVER recent AS payment_value
FROM {{events}} WHERE event_type = 'payment'
WINDOW recent AS (PARTITION BY customer_id ORDER BY event_time
                  RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW)
QUALIFY payment_count >= 5
