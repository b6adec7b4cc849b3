WITH RECURSIVE moves AS (
    SELECT product_id AS source,
           lead(product_id) OVER (PARTITION BY session_id ORDER BY event_time, log_id) AS target
    FROM event_log WHERE event_type = 'product_view'),
links AS (
    SELECT source, target, count(*) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY source) AS part
    FROM moves WHERE source <> target GROUP BY source, target),
products AS (
    SELECT source AS product_id, count(*) OVER () AS n,
           NOT coalesce(bool_or(source <> target), false) AS is_dead_end
    FROM moves GROUP BY source),
scores (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM products
    UNION ALL
    SELECT iteration + 1, product_id,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(is_dead_end, score, 0)) OVER () / n)
    FROM scores JOIN products USING (product_id)
    LEFT JOIN (SELECT target, sum(score * part) AS received
               FROM scores JOIN links ON source = product_id GROUP BY target) ON target = product_id
    WHERE iteration < 20)
SELECT product_id, score,
       (SELECT coalesce(sum(weight), 0) FROM links WHERE target = product_id)::BIGINT AS in_weight
FROM scores WHERE iteration = 20
