WITH marked AS (
    SELECT *, price IS DISTINCT FROM
              lag(price) OVER (PARTITION BY product_id ORDER BY event_time, log_id) AS is_change
    FROM {{events}}),
numbered AS (
    SELECT *, count(*) FILTER (is_change)
              OVER (PARTITION BY product_id ORDER BY event_time, log_id) AS period_no
    FROM marked)
SELECT product_id, period_no, price, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to,
       count(*) AS event_count,
       coalesce(sum(quantity) FILTER (event_type = 'purchase'), 0)::BIGINT AS units_sold
FROM numbered GROUP BY product_id, period_no, price
