WITH samples AS (
    SELECT instance_name, make_timestamp(epoch_us(scraped_at)) AS sampled_at, up_value,
           date_trunc('minute', sampled_at + INTERVAL 59999999 MICROSECOND) AS seen_from
    FROM scrape_results WHERE job_name = 'api' AND isfinite(up_value)),
minutes AS (
    SELECT instance_name,
           unnest(generate_series(min(seen_from), max(seen_from),
                                  INTERVAL 1 MINUTE)) AS evaluated_at
    FROM samples GROUP BY instance_name),
seen AS (
    SELECT m.instance_name, evaluated_at, arg_max(up_value, sampled_at) AS up_value
    FROM minutes m
    LEFT JOIN samples s ON s.instance_name = m.instance_name AND sampled_at <= evaluated_at
                       AND sampled_at > evaluated_at - INTERVAL 5 MINUTE
    GROUP BY ALL),
runs AS (
    SELECT *, count(*) FILTER (up_value >= 1)
              OVER (PARTITION BY instance_name ORDER BY evaluated_at) AS run
    FROM seen)
SELECT instance_name, evaluated_at, up_value,
       min(evaluated_at) FILTER (coalesce(up_value, 0) < 1)
           OVER (PARTITION BY instance_name, run ORDER BY evaluated_at) AS breach_since,
       CASE WHEN breach_since IS NULL THEN 'normal'
            WHEN evaluated_at >= breach_since + INTERVAL 2 MINUTE THEN 'firing'
            ELSE 'pending' END AS alert_state
FROM runs
