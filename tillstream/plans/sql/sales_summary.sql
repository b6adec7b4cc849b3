WITH keys AS (
    SELECT table_name, group_value, sum(record_count) AS orders, sum(total_revenue) AS revenue
    FROM {{last_hour_windows}} GROUP BY ALL)
SELECT 60 AS window_minutes,
       coalesce(sum(revenue) FILTER (table_name = 'sales_by_category'), 0) AS total_revenue,
       coalesce(sum(orders) FILTER (table_name = 'sales_by_category'), 0)::BIGINT AS total_orders,
       first(group_value ORDER BY revenue DESC, group_value)
           FILTER (table_name = 'sales_by_category') AS top_category,
       max(revenue) FILTER (table_name = 'sales_by_category') AS top_category_revenue,
       first(group_value ORDER BY revenue DESC, group_value)
           FILTER (table_name = 'sales_by_country') AS top_country,
       max(revenue) FILTER (table_name = 'sales_by_country') AS top_country_revenue
FROM keys
