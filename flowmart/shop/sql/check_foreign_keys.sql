WITH product_links AS (
    SELECT 'product_reviews' AS table_name, CAST(id AS VARCHAR) AS row_key, product_id FROM product_reviews
    UNION ALL SELECT 'order_items', order_id || '/' || product_id, product_id FROM order_items
    UNION ALL SELECT 'new_order_items', CAST(line_id AS VARCHAR), product_id FROM new_order_items
    UNION ALL SELECT 'change_requests', CAST(request_id AS VARCHAR), product_id FROM change_requests
), customer_links AS (
    SELECT 'product_reviews' AS table_name, CAST(id AS VARCHAR) AS row_key, customer_id FROM product_reviews
    UNION ALL SELECT 'shop_orders', id, customer_id FROM shop_orders
    UNION ALL SELECT 'new_orders', CAST(request_id AS VARCHAR), customer_id FROM new_orders
    UNION ALL SELECT 'change_requests', CAST(request_id AS VARCHAR), customer_id FROM change_requests
), unmatched AS (
    SELECT table_name, 'product_id' AS column_name, row_key, CAST(product_id AS VARCHAR) AS missing_value
    FROM product_links ANTI JOIN product_catalog ON id = product_id
    UNION
    SELECT table_name, 'customer_id', row_key, CAST(customer_id AS VARCHAR)
    FROM customer_links ANTI JOIN customer_accounts ON id = customer_id
    UNION
    SELECT 'order_items', 'order_id', order_id || '/' || product_id, order_id
    FROM order_items ANTI JOIN shop_orders ON id = order_id
    UNION
    SELECT 'new_order_items', 'request_id', CAST(line_id AS VARCHAR), CAST(request_id AS VARCHAR)
    FROM new_order_items ANTI JOIN new_orders USING (request_id)
)
SELECT * FROM unmatched WHERE missing_value IS NOT NULL
