SELECT from_type, to_type, count(*) AS step_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS step_share,
       avg(micros) / 1e6 AS mean_seconds
FROM (SELECT event_type AS from_type, lead(event_type) OVER in_session AS to_type,
             epoch_us(lead(event_time) OVER in_session) - epoch_us(event_time) AS micros
      FROM event_log WINDOW in_session AS (PARTITION BY session_id ORDER BY event_time, log_id))
GROUP BY from_type, to_type
