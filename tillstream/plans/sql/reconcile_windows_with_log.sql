SELECT date_trunc('minute', event_time) AS window_start, event_type, count(*) AS window_count,
       count(is_logged) AS logged_count,
       count(*) FILTER (reasons = '' AND is_logged IS NULL) AS redelivered_count,
       count(*) FILTER (reasons <> '') AS unstorable_count
FROM {{validated}}
LEFT JOIN (SELECT topic, partition_id, record_offset, true AS is_logged FROM {{logged}})
    USING (topic, partition_id, record_offset)
WHERE event_time IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL HAVING window_count <> logged_count
