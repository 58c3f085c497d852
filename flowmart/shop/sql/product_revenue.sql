SELECT id, name, category, CAST(sum(CAST(order_items.price AS DECIMAL(21, 2)) * quantity) AS DECIMAL(31, 2)) AS revenue
FROM product_catalog JOIN order_items ON product_id = id
GROUP BY ALL
