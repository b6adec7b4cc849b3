SELECT lower(event_id) AS event_id, event_type, customer_id, session_id, product_id, category,
       price, quantity, country, device, payment_method, topic AS kafka_topic, event_time
FROM {{logged}}
