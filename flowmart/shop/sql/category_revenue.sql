WITH sold AS (
    SELECT category, order_id, quantity, CAST(order_items.price AS DECIMAL(21, 2)) * quantity AS amount
    FROM order_items JOIN product_catalog ON id = product_id
    WHERE order_id IN (SELECT id FROM shop_orders)
)
SELECT category, count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_items_sold,
       CAST(sum(amount) AS DECIMAL(31, 2)) AS total_revenue
FROM sold
GROUP BY ALL
ORDER BY total_revenue DESC NULLS FIRST, category
