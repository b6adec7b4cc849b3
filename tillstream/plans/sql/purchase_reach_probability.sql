WITH RECURSIVE moves AS (
    SELECT product_id AS source,
           coalesce(lead(event_type) OVER in_session = 'purchase', false) AS buys,
           lead(CASE WHEN event_type = 'product_view' THEN product_id END) OVER in_session AS target
    FROM event_log WHERE event_type IN ('product_view', 'purchase')
    WINDOW in_session AS (PARTITION BY session_id ORDER BY event_time, log_id)
    QUALIFY NOT bool_or(event_type = 'purchase') OVER in_session),
chances (steps, product_id, move_count, direct, chance) AS (
    SELECT 1, source, count(*), avg(buys::INTEGER), avg(buys::INTEGER) FROM moves GROUP BY source
    UNION ALL
    SELECT own.steps + 1, source, own.move_count, own.direct,
           avg(if(buys, 1, coalesce(onward.chance, 0)))
    FROM moves JOIN chances own ON own.product_id = source
    LEFT JOIN chances onward ON onward.product_id = target
    WHERE own.steps < 15 GROUP BY ALL)
SELECT product_id, move_count, direct AS direct_probability, chance AS reach_probability
FROM chances WHERE steps = 15
