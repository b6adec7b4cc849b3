WITH checked AS (
    SELECT date_trunc('hour', appended_at) AS hour_start, topic, reasons,
           count(*) OVER (PARTITION BY hour_start, topic) AS delivered
    FROM {{validated}})
SELECT hour_start, topic, reason, count(*) AS record_count,
       count(*) / any_value(delivered) AS record_share
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM checked WHERE reasons <> '')
GROUP BY hour_start, topic, reason
