WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets FROM order_items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       count(*) / a.baskets AS confidence_a,
       count(*) / b.baskets AS confidence_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM order_items) / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
