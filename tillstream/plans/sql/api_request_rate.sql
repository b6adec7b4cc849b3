WITH samples AS (
    SELECT DISTINCT handler_path, (instance_name, http_method, status_class) AS series,
           make_timestamp(epoch_us(scraped_at)) AS sampled_at, requests_total AS total
    FROM request_counters WHERE job_name = 'api' AND isfinite(requests_total)),
rises AS (
    SELECT *, lag(sampled_at) OVER in_time AS before_at,
           if(total < lag(total) OVER in_time, total, total - lag(total) OVER in_time) AS rise
    FROM samples WINDOW in_time AS (PARTITION BY handler_path, series ORDER BY sampled_at))
SELECT evaluated_at, handler_path, sum(rise) / 300 AS requests_per_second,
       count(DISTINCT series) AS series_count
FROM generate_series(TIMESTAMP '2025-06-08 23:00:00', TIMESTAMP '2025-06-09',
                     INTERVAL 1 MINUTE) AS minutes (evaluated_at)
JOIN rises ON before_at > evaluated_at - INTERVAL 5 MINUTE AND sampled_at <= evaluated_at
GROUP BY ALL
