SELECT topic AS kafka_topic, partition_id, record_offset, event_id, event_type, customer_id,
       session_id, product_id, category, price_text::DOUBLE AS price, quantity, country, device,
       payment_method, event_time, price_text::DOUBLE * quantity AS revenue
FROM {{decoded}}
