WITH steps AS (
    SELECT DISTINCT event_id, event_type, session_id, event_time FROM {{decoded}}
    WHERE event_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL)
SELECT c.event_id AS checkout_id, c.session_id, c.event_time AS checkout_at,
       count(p.event_id) AS payment_count, min(p.event_time) AS first_payment_at
FROM (SELECT * FROM steps WHERE event_type = 'checkout') c
LEFT JOIN (SELECT * FROM steps WHERE event_type = 'payment') p
       ON p.session_id = c.session_id
      AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 10 MINUTE
GROUP BY ALL
