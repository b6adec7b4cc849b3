WITH counts AS (
    SELECT event_type, date_trunc('hour', event_time) AS hour_start, count(*) AS n
    FROM {{events}} GROUP BY ALL),
hours AS (
    SELECT event_type,
           unnest(generate_series((SELECT min(hour_start) FROM counts),
                                  (SELECT max(hour_start) FROM counts),
                                  INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT event_type FROM counts)),
weeks AS (
    SELECT event_type, hour_start, coalesce(n, 0) AS event_count,
           list(coalesce(n, 0)) OVER (PARTITION BY event_type, hour(hour_start) ORDER BY hour_start
                                      ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS week_before
    FROM hours LEFT JOIN counts USING (event_type, hour_start))
SELECT event_type, hour_start, event_count, list_sort(week_before)[4] AS baseline,
       CASE WHEN event_count >= 3 * baseline + 5 THEN 'spike'
            WHEN baseline >= 3 * event_count + 5 THEN 'drop' END AS anomaly
FROM weeks WHERE len(week_before) = 7 AND anomaly IS NOT NULL
