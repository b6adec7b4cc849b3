WITH repaired AS (
    SELECT * REPLACE (
        lower(event_id) AS event_id,
        coalesce(session_id, parsed ->> 'sessionId') AS session_id,
        TRY_CAST(round(TRY_CAST(coalesce(
            price_text, regexp_extract(parsed ->> 'price', '^-?[0-9]+(\.[0-9]+)?$'))
            AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS price,
        coalesce(quantity, TRY_CAST(regexp_extract(parsed ->> 'quantity', '^-?[0-9]+$') AS INTEGER))
            AS quantity)
    FROM (SELECT *, TRY_CAST(TRY(decode(payload)) AS JSON) AS parsed FROM {{validated}})
    WHERE reasons <> ''),
recovered AS (
    SELECT topic, partition_id, record_offset, event_id, session_id, price, quantity,
           row_number() OVER (PARTITION BY event_id
                              ORDER BY appended_at, topic, partition_id, record_offset) = 1
               AND event_id NOT IN (SELECT lower(event_id) FROM {{logged}}) AS is_new
    FROM repaired
    WHERE regexp_full_match(event_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
      AND price IS NOT NULL AND quantity IS NOT NULL AND event_time IS NOT NULL
      AND length(topic) <= 64 AND length(category) <= 64 AND length(country) <= 64
      AND length(event_type) <= 32 AND length(customer_id) <= 32 AND length(session_id) <= 32
      AND length(product_id) <= 32 AND length(device) <= 32 AND length(payment_method) <= 32)
SELECT topic, partition_id, record_offset,
       CASE WHEN is_new THEN 'inserted' WHEN NOT is_new THEN 'duplicate'
            ELSE 'still_refused' END AS outcome,
       event_id, session_id, price, quantity
FROM (SELECT topic, partition_id, record_offset FROM repaired)
LEFT JOIN recovered USING (topic, partition_id, record_offset)
