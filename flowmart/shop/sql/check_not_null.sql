WITH cells AS (
    SELECT 'new_products' AS table_name, request_id AS row_id,
           unnest(['name', 'description', 'category', 'price']) AS column_name,
           unnest([name IS NULL, description IS NULL, category IS NULL, price IS NULL]) AS missing
    FROM new_products
    UNION ALL
    SELECT 'new_accounts', request_id, unnest(['name', 'email', 'passwd_hash']),
           unnest([name IS NULL, email IS NULL, passwd_hash IS NULL])
    FROM new_accounts
    UNION ALL
    SELECT 'new_order_items', line_id, 'product_id', product_id IS NULL FROM new_order_items
    UNION ALL
    SELECT 'change_requests', request_id, unnest(['product_id', 'customer_id', 'review', 'rank']),
           unnest([product_id IS NULL, customer_id IS NULL, review IS NULL, rank IS NULL])
    FROM change_requests
    WHERE kind = 'add_review'
)
SELECT DISTINCT table_name, column_name, row_id FROM cells WHERE missing
