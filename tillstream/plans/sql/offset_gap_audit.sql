SELECT topic, partition_id, lag(record_offset) OVER in_order + 1 AS first_missing,
       record_offset - 1 AS last_missing, record_offset - first_missing AS missing_count,
       lag(appended_at) OVER in_order AS before_at, appended_at AS after_at
FROM {{records}}
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing_count > 0
