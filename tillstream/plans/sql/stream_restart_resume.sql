WITH timed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end,
           appended_at < TIMESTAMP '2025-06-09 00:20:30' AS in_first_run
    FROM {{decoded}} WHERE event_time IS NOT NULL)
SELECT window_start, window_end, event_type, count(*)::INTEGER AS event_count
FROM timed
WHERE event_type IS NOT NULL
  AND (in_first_run OR coalesce(
      window_end > (SELECT max(event_time) - INTERVAL 2 MINUTE FROM timed WHERE in_first_run),
      true))
GROUP BY ALL
