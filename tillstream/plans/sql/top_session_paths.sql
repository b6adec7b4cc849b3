WITH steps AS (
    SELECT *, event_type IS DISTINCT FROM
              lag(event_type) OVER (PARTITION BY session_id ORDER BY event_time, log_id) AS is_step
    FROM {{events}}),
paths AS (
    SELECT string_agg(event_type, '>' ORDER BY event_time, log_id) FILTER (is_step) AS session_path,
           sum(revenue) AS revenue
    FROM steps GROUP BY session_id)
SELECT row_number() OVER (ORDER BY count(*) DESC, session_path)::INTEGER AS path_rank, session_path,
       count(*) AS session_count, coalesce(sum(revenue), 0) AS revenue
FROM paths GROUP BY session_path QUALIFY path_rank <= 100
