SELECT group_value AS category, sum(total_revenue) AS revenue
FROM {{last_hour_windows}} WHERE table_name = 'sales_by_category'
GROUP BY ALL ORDER BY revenue DESC, category
