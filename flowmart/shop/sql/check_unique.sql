WITH requests AS (SELECT DISTINCT request_id, lower(order_id) AS order_id FROM new_orders),
holders AS (
    SELECT 'account_email' AS constraint_name, email AS key_value, true AS is_stored FROM customer_accounts
    UNION ALL SELECT 'account_email', email, false FROM (SELECT DISTINCT * FROM new_accounts)
    UNION ALL SELECT 'order_id', lower(id), true FROM shop_orders
    UNION ALL SELECT 'order_id', order_id, false FROM requests
    UNION ALL SELECT 'order_item', lower(order_id) || '/' || product_id, true FROM order_items
    UNION ALL SELECT 'order_item', order_id || '/' || product_id, false
              FROM (SELECT DISTINCT * FROM new_order_items) JOIN requests USING (request_id)
)
SELECT constraint_name, key_value,
       count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS incoming_rows
FROM holders
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
