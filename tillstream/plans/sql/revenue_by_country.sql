SELECT group_value AS country, sum(total_revenue) AS revenue
FROM {{last_hour_windows}} WHERE table_name = 'sales_by_country'
GROUP BY ALL ORDER BY revenue DESC, country
