WITH dated AS (
    SELECT customer_id, revenue, date_trunc('week', event_time)::DATE AS active_week,
           min(active_week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM {{events}}),
cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention_rate,
       coalesce(sum(revenue), 0) AS revenue
FROM dated JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
