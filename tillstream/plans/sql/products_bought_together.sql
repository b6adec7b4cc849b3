WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own_baskets
    FROM (SELECT DISTINCT session_id, product_id FROM event_log WHERE event_type = 'purchase'))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       count(*) / a.own_baskets AS confidence_a_to_b, count(*) / b.own_baskets AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT session_id) FROM baskets)
           / (a.own_baskets * b.own_baskets) AS lift
FROM baskets a JOIN baskets b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.own_baskets, b.own_baskets HAVING count(*) >= 2
