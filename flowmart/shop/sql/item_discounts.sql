SELECT order_id, product_id,
       CAST(CAST(order_items.price AS DECIMAL(21, 2)) * quantity AS DECIMAL(21, 2)) AS line_total,
       CAST(CAST(product_catalog.price - order_items.price AS DECIMAL(22, 2)) * quantity AS DECIMAL(22, 2)) AS discount
FROM order_items JOIN product_catalog ON id = product_id
