WITH headers AS (
    SELECT shop_orders.id AS order_id, order_date, name AS customer_name, email
    FROM shop_orders JOIN customer_accounts ON customer_accounts.id = customer_id
), lines AS (
    SELECT order_items.*, name AS product_name
    FROM order_items JOIN product_catalog ON id = product_id
)
SELECT headers.*, product_name, quantity, price,
       CAST(CAST(price AS DECIMAL(21, 2)) * quantity AS DECIMAL(21, 2)) AS line_total
FROM headers JOIN lines USING (order_id)
ORDER BY order_date DESC NULLS FIRST, order_id, product_id
