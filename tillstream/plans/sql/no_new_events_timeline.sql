WITH stored AS (
    SELECT event_time,
           date_trunc('minute', ingested_at + INTERVAL 59999999 MICROSECOND) AS seen_from
    FROM {{events}}),
minutes AS (
    SELECT unnest(generate_series(min(seen_from), max(seen_from),
                                  INTERVAL 1 MINUTE)) AS evaluated_at
    FROM stored),
sightings AS (
    SELECT unnest(generate_series(seen_from, event_time + INTERVAL 5 MINUTE,
                                  INTERVAL 1 MINUTE)) AS seen_at
    FROM stored),
counted AS (
    SELECT evaluated_at, count(seen_at) AS event_count,
           sum(count(seen_at)) OVER (ORDER BY evaluated_at) AS run
    FROM minutes LEFT JOIN sightings ON seen_at = evaluated_at GROUP BY evaluated_at)
SELECT evaluated_at, event_count,
       min(evaluated_at) FILTER (event_count = 0)
           OVER (PARTITION BY run ORDER BY evaluated_at) AS breach_since,
       CASE WHEN breach_since IS NULL THEN 'normal'
            WHEN evaluated_at >= breach_since + INTERVAL 5 MINUTE THEN 'firing'
            ELSE 'pending' END AS alert_state
FROM counted
