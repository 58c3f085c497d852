SELECT 'new_products' AS table_name, 'category' AS column_name, request_id AS row_id
FROM new_products WHERE category NOT IN ('coffee', 'mug', 't-shirt')
UNION SELECT 'new_products', 'price', request_id FROM new_products WHERE price <= 0
UNION SELECT 'new_products', 'stock_quantity', request_id FROM new_products WHERE stock_quantity < 0
UNION SELECT 'new_order_items', 'quantity', line_id FROM new_order_items WHERE quantity <= 0
UNION SELECT 'change_requests', 'rank', request_id
      FROM change_requests WHERE kind = 'add_review' AND (rank < 1 OR rank > 5)
