-- Decoded records with the sorted reasons why the event log refuses them.
SELECT *, TRY_CAST(round(TRY_CAST(price_text AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS price,
       concat_ws(',',
           CASE WHEN NOT regexp_full_match(event_id,
                                           '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
                THEN 'bad_uuid' END,
           CASE WHEN category IS NULL THEN 'missing:category' END,
           CASE WHEN country IS NULL THEN 'missing:country' END,
           CASE WHEN customer_id IS NULL THEN 'missing:customer_id' END,
           CASE WHEN device IS NULL THEN 'missing:device' END,
           CASE WHEN event_id IS NULL THEN 'missing:event_id' END,
           CASE WHEN event_type IS NULL THEN 'missing:event_type' END,
           CASE WHEN payment_method IS NULL THEN 'missing:payment_method' END,
           CASE WHEN price_text IS NULL THEN 'missing:price' END,
           CASE WHEN product_id IS NULL THEN 'missing:product_id' END,
           CASE WHEN quantity IS NULL THEN 'missing:quantity' END,
           CASE WHEN session_id IS NULL THEN 'missing:session_id' END,
           CASE WHEN event_time IS NULL THEN 'missing:timestamp' END,
           CASE WHEN price_text IS NOT NULL AND price IS NULL THEN 'price_range' END,
           CASE WHEN length(category) > 64 THEN 'too_long:category' END,
           CASE WHEN length(country) > 64 THEN 'too_long:country' END,
           CASE WHEN length(customer_id) > 32 THEN 'too_long:customer_id' END,
           CASE WHEN length(device) > 32 THEN 'too_long:device' END,
           CASE WHEN length(event_type) > 32 THEN 'too_long:event_type' END,
           CASE WHEN length(payment_method) > 32 THEN 'too_long:payment_method' END,
           CASE WHEN length(product_id) > 32 THEN 'too_long:product_id' END,
           CASE WHEN length(session_id) > 32 THEN 'too_long:session_id' END,
           CASE WHEN length(topic) > 64 THEN 'too_long:topic' END) AS reasons
FROM {{decoded}}
