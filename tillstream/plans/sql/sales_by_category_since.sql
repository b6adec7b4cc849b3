SELECT window_start, window_end, group_value AS category, total_revenue,
       record_count AS order_count, avg_order_value
FROM {{last_hour_windows}} WHERE table_name = 'sales_by_category'
ORDER BY window_start DESC, total_revenue DESC, category
