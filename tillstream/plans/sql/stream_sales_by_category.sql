SELECT window_start, window_end, group_value AS category,
       total_revenue, order_count, avg_order_value
FROM {{record_sales}} WHERE breakdown = 'category'
