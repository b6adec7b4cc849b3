WITH checks AS (
    SELECT ago, TIMESTAMP '2025-06-09 00:00:00' - to_minutes(ago) AS checked_at
    FROM range(6) AS minutes (ago)),
log_breaches AS (
    SELECT 'no_new_events' AS alert_name, NULL::VARCHAR AS instance_name, ago,
           NOT EXISTS (SELECT 1 FROM {{events}} WHERE ingested_at <= checked_at
                       AND event_time >= checked_at - INTERVAL 5 MINUTE) AS is_breach
    FROM checks),
answers AS (
    SELECT instance_name, ago, up_value
    FROM scrape_results, checks
    WHERE job_name = 'api' AND ago <= 2
      AND epoch_us(checked_at) - epoch_us(scraped_at) BETWEEN 0 AND 299999999
    QUALIFY row_number() OVER (PARTITION BY instance_name, ago ORDER BY scraped_at DESC) = 1
        AND isfinite(up_value)),
breaches AS (
    SELECT * FROM log_breaches
    UNION ALL
    SELECT 'api_down', instance_name, ago, up_value < 1 FROM answers
    UNION ALL
    SELECT 'api_down', NULL, ago, ago NOT IN (SELECT ago FROM answers) FROM checks WHERE ago <= 2)
SELECT alert_name, instance_name,
       CASE WHEN count(*) FILTER (is_breach) = if(alert_name = 'api_down', 3, 6) THEN 'firing'
            WHEN bool_or(is_breach AND ago = 0) THEN 'pending'
            ELSE 'normal' END AS alert_state
FROM breaches
GROUP BY alert_name, instance_name
HAVING min(ago) = 0
