SELECT 'new_products' AS table_name, 'name' AS column_name, request_id AS row_id, 'too_long' AS problem
FROM new_products WHERE length(name) > 100
UNION SELECT 'new_products', 'price', request_id, 'overflow' FROM new_products WHERE abs(price) >= 100000000
UNION SELECT 'new_orders', 'total_amount', request_id, 'overflow' FROM new_orders WHERE abs(total_amount) >= 100000000
UNION SELECT 'new_order_items', 'price', line_id, 'overflow' FROM new_order_items WHERE abs(price) >= 100000000
UNION SELECT 'new_products', 'stock_quantity', request_id, 'overflow'
      FROM new_products WHERE stock_quantity NOT BETWEEN -2147483648 AND 2147483647
UNION SELECT 'new_order_items', 'quantity', line_id, 'overflow'
      FROM new_order_items WHERE quantity NOT BETWEEN -2147483648 AND 2147483647
UNION SELECT 'change_requests', 'rank', request_id, 'overflow'
      FROM change_requests WHERE kind = 'add_review' AND rank NOT BETWEEN -32768 AND 32767
UNION SELECT 'new_orders', 'order_id', request_id, 'not_uuid'
      FROM new_orders WHERE NOT regexp_full_match(order_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
