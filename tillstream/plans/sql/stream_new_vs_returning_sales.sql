SELECT date_trunc('minute', event_time) AS window_start,
       CASE WHEN customer_id IS NULL THEN 'unknown' WHEN bought THEN 'buyer'
            WHEN NOT bought THEN 'visitor' ELSE 'new' END AS customer_status,
       count(*) AS order_count, round(coalesce(sum(revenue), 0), 2)::DECIMAL(38, 2) AS total_revenue
FROM {{decoded}}
LEFT JOIN (SELECT customer_id, bool_or(event_type = 'purchase') AS bought
           FROM event_log GROUP BY ALL) USING (customer_id)
WHERE event_type = 'purchase' AND event_time IS NOT NULL
GROUP BY ALL
