SELECT *,
       coalesce(sign(total_revenue) * (((abs(total_revenue) * 200)::HUGEINT + order_count)
                                       // nullif(2 * order_count, 0)) * 0.01,
                0)::DECIMAL(38, 2) AS avg_order_value
FROM (SELECT replace(table_name, 'sales_by_', '') AS breakdown, group_value, grain,
             date_trunc(grain, window_start)::TIMESTAMP AS period_start, count(*) AS window_count,
             sum(total_revenue) AS total_revenue, sum(record_count)::BIGINT AS order_count
      FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain
            FROM {{windows}} WHERE table_name IN ('sales_by_category', 'sales_by_country'))
      GROUP BY ALL)
