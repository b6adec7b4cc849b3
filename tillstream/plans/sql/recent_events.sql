SELECT event_id, event_type, customer_id, product_id, category, price, quantity, country, device,
       payment_method, kafka_topic, event_time
FROM {{events}} ORDER BY event_time DESC, event_id LIMIT 50
