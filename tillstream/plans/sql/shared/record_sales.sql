-- One-minute sales of the broker records, by category and by country.
SELECT breakdown, group_value, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       TRY_CAST(round(total, 2) AS DECIMAL(14, 2)) AS total_revenue, orders::INTEGER AS order_count,
       TRY_CAST(sign(total) * ((floor(abs(total) * 200)::HUGEINT + priced) // (2 * priced)) * 0.01
                AS DECIMAL(14, 2)) AS avg_order_value
FROM (SELECT breakdown, group_value, date_trunc('minute', event_time) AS window_start,
             coalesce(sum(revenue), 0) AS total, count(*) AS orders,
             greatest(count(revenue), 1) AS priced
      FROM (UNPIVOT {{decoded}} ON category, country INTO NAME breakdown VALUE group_value)
      WHERE event_type = 'purchase' AND event_time IS NOT NULL
      GROUP BY ALL)
