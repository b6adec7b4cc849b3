WITH named AS (SELECT *, lower(customer_id) = 'cust-70007' AS is_named FROM {{events}}),
marked AS (
    SELECT *, NOT is_named AND customer_id ILIKE 'anon-%'
              AND bool_or(is_named) OVER (PARTITION BY session_id) AS is_linked
    FROM named)
SELECT event_time::DATE AS event_day, count(*) FILTER (is_named) AS named_rows,
       count(*) FILTER (is_linked) AS linked_rows,
       count(*) FILTER (NOT is_named AND NOT is_linked) AS kept_rows,
       count(DISTINCT customer_id) FILTER (NOT is_named AND NOT is_linked) AS kept_customers
FROM marked
GROUP BY ALL
