SELECT alert_name, instance_name, breach_since, min(evaluated_at) AS fired_at,
       max(evaluated_at) AS last_firing_at, count(*) AS firing_minutes
FROM (SELECT 'no_new_events' AS alert_name, * FROM {{no_new_events_timeline}}
      UNION ALL BY NAME
      SELECT 'api_down' AS alert_name, * FROM {{api_down_timeline}})
WHERE alert_state = 'firing'
GROUP BY ALL
