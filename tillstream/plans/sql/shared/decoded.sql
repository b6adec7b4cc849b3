-- Broker records with their twelve fields. An unreadable field is null.
SELECT * EXCLUDE (body),
       body ->> 'event_id' AS event_id,
       body ->> 'event_type' AS event_type,
       body ->> 'customer_id' AS customer_id,
       body ->> 'session_id' AS session_id,
       body ->> 'product_id' AS product_id,
       body ->> 'category' AS category,
       CASE WHEN json_type(body, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN body ->> 'price' END AS price_text,
       CASE WHEN json_type(body, 'quantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> 'quantity' AS INTEGER) END AS quantity,
       body ->> 'country' AS country,
       body ->> 'device' AS device,
       body ->> 'payment_method' AS payment_method,
       CASE WHEN regexp_full_match(body ->> 'timestamp', '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(TRY_CAST(body ->> 'timestamp' AS TIMESTAMPTZ)))
            WHEN regexp_full_match(body ->> 'timestamp', '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
            THEN TRY_CAST(body ->> 'timestamp' AS TIMESTAMP) END AS event_time,
       TRY_CAST(price_text AS DECIMAL(27, 12)) * quantity AS revenue
FROM {{records}}
