SELECT p.event_id, p.customer_id, p.product_id,
       v.event_id AS view_event_id, v.device AS view_device,
       (epoch_us(p.event_time) - epoch_us(v.event_time)) / 1e6 AS seconds_to_purchase,
       p.session_id = v.session_id AS same_session
FROM (SELECT * FROM {{events}} WHERE event_type = 'purchase') p
LEFT JOIN (SELECT * FROM {{events}} WHERE event_type = 'product_view') v
       ON v.customer_id = p.customer_id AND v.product_id = p.product_id
      AND v.event_time BETWEEN p.event_time - INTERVAL 7 DAY AND p.event_time
QUALIFY row_number() OVER (PARTITION BY p.log_id ORDER BY v.event_time DESC, v.log_id DESC) = 1
