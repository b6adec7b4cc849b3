-- The outbox rows that can be sent, with their topic.
SELECT topic, event_id, event_type, customer_id, session_id, product_id, category, price, quantity,
       country, device, payment_method, make_timestamp(epoch_us(event_time)) AS event_time
FROM (SELECT * FROM outbox_events WHERE COLUMNS(*) IS NOT NULL) JOIN {{routes}} USING (event_type)
WHERE isfinite(price)
