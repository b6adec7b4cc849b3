WITH writes AS (
    SELECT *, max(record_count) OVER same_key AS peak_count,
           arg_max(record_count, updated_at) OVER same_key AS current_count,
           lead(updated_at) OVER (same_key ORDER BY updated_at) AS next_at
    FROM (SELECT DISTINCT * FROM {{window_writes}})
    WINDOW same_key AS (PARTITION BY table_name, window_start, group_value))
SELECT table_name, window_start, group_value, current_count, peak_count,
       max(updated_at) AS peak_at, max(next_at) AS overwritten_at
FROM writes WHERE record_count = peak_count AND current_count < peak_count
GROUP BY ALL
