SELECT window_start, window_end, group_value AS category, total_revenue, order_count,
       avg_order_value,
       CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER same_key = 2 THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM (SELECT *, true AS is_new FROM {{record_sales}} WHERE breakdown = 'category'
      UNION ALL BY NAME
      SELECT *, record_count AS order_count, false AS is_new
      FROM {{windows}} WHERE table_name = 'sales_by_category')
WINDOW same_key AS (PARTITION BY window_start, group_value)
QUALIFY is_new = bool_or(is_new) OVER same_key
