WITH marked AS (
    SELECT customer_id, event_time, event_type,
           event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time)
                        + INTERVAL 30 MINUTE AS after_silence
    FROM {{decoded}} WHERE customer_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_silence)
              OVER (PARTITION BY customer_id ORDER BY event_time) AS visit_no
    FROM marked)
SELECT customer_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS order_count
FROM numbered GROUP BY customer_id, visit_no
