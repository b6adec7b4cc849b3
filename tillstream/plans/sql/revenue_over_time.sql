SELECT bucket_minutes, time_bucket(to_minutes(bucket_minutes), window_start) AS bucket_start,
       sum(total_revenue) AS revenue
FROM (SELECT *, unnest([1, 5]) AS bucket_minutes FROM {{windows}})
WHERE table_name = 'sales_by_category' AND window_start >= TIMESTAMP '2025-06-08 18:00:00'
GROUP BY ALL ORDER BY bucket_start, bucket_minutes
