WITH timed AS (
    SELECT date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           max(event_time) OVER (ORDER BY epoch_us(appended_at) // 10000000
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM {{decoded}} WHERE event_time IS NOT NULL),
counted AS (
    SELECT lateness_minutes,
           (SELECT count(*) FROM timed
            WHERE window_end <= newest_before - to_minutes(lateness_minutes)) AS late_records
    FROM (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 1440]) AS lateness_minutes))
SELECT *, late_records / (SELECT nullif(count(*), 0) FROM timed) AS late_share FROM counted
