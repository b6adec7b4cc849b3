WITH windows AS (
    SELECT breakdown, group_value, date_trunc('minute', event_time), count(*) AS orders,
           round(sum(price::VARCHAR::DECIMAL(27, 12) * quantity), 2) AS revenue
    FROM (UNPIVOT {{published}} ON category, country INTO NAME breakdown VALUE group_value)
    WHERE event_type = 'purchase' AND event_time >= TIMESTAMP '2025-06-08 04:00:00'
    GROUP BY ALL),
keys AS (
    SELECT breakdown, group_value, sum(orders) AS orders, sum(revenue) AS revenue
    FROM windows GROUP BY ALL)
SELECT 1440 AS window_minutes,
       coalesce(sum(revenue) FILTER (breakdown = 'category'), 0) AS total_revenue,
       coalesce(sum(orders) FILTER (breakdown = 'category'), 0)::BIGINT AS total_orders,
       first(group_value ORDER BY revenue DESC, group_value)
           FILTER (breakdown = 'category') AS top_category,
       max(revenue) FILTER (breakdown = 'category') AS top_category_revenue,
       first(group_value ORDER BY revenue DESC, group_value)
           FILTER (breakdown = 'country') AS top_country,
       max(revenue) FILTER (breakdown = 'country') AS top_country_revenue
FROM keys
