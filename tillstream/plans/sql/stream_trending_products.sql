SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY view_count DESC, product_id)::INTEGER AS product_rank,
       product_id, view_count
FROM (SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, product_id,
             count(*) AS view_count
      FROM {{decoded}}
      WHERE event_type = 'product_view' AND product_id IS NOT NULL AND event_time IS NOT NULL
      GROUP BY ALL)
QUALIFY product_rank <= 10
