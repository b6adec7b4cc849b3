SELECT product_id, row_number() OVER best_first AS product_rank, total_revenue,
       sum(total_revenue) OVER best_first AS running_revenue,
       running_revenue::DOUBLE / (sum(total_revenue) OVER ())::DOUBLE AS running_share
FROM (SELECT product_id, sum(revenue) AS total_revenue FROM {{events}} GROUP BY ALL)
WHERE total_revenue > 0
WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
