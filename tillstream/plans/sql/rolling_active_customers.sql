WITH active AS (
    SELECT DISTINCT customer_id, event_time::DATE AS active_day,
           min(event_time::DATE) OVER (PARTITION BY customer_id) AS first_day
    FROM {{events}}),
days AS (
    SELECT unnest(generate_series(min(active_day), max(active_day), INTERVAL 1 DAY))::DATE
           AS activity_day
    FROM active)
SELECT activity_day,
       count(DISTINCT customer_id) FILTER (active_day = activity_day) AS active_1d,
       count(DISTINCT customer_id) FILTER (active_day > activity_day - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d,
       count(DISTINCT customer_id) FILTER (first_day = activity_day) AS new_customers
FROM days LEFT JOIN active ON active_day BETWEEN activity_day - 29 AND activity_day
GROUP BY ALL
