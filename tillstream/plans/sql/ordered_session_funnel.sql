WITH trails AS (
    SELECT coalesce(string_agg(
               list_position(['login', 'search', 'add_to_cart', 'checkout', 'purchase'],
                             event_type),
               '' ORDER BY event_time, log_id), '') AS trail
    FROM event_log GROUP BY session_id),
stages AS (
    SELECT stage_no, event_type,
           (SELECT count(*) FROM trails WHERE trail LIKE pattern) AS session_count
    FROM (VALUES (0, NULL, '%'), (1, 'login', '%1%'), (2, 'search', '%1%2%'),
                 (3, 'add_to_cart', '%1%2%3%'), (4, 'checkout', '%1%2%3%4%'),
                 (5, 'purchase', '%1%2%3%4%5%')) AS stages (stage_no, event_type, pattern))
SELECT *, session_count / nullif(lag(session_count) OVER (ORDER BY stage_no), 0) AS step_rate
FROM stages QUALIFY stage_no > 0
