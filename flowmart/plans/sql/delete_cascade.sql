WITH products AS (
    SELECT DISTINCT product_id AS id,
           CASE WHEN product_id NOT IN (SELECT id FROM product_catalog) THEN 'not_found'
                WHEN product_id IN (SELECT product_id FROM order_items) THEN 'refused'
                ELSE 'deleted' END AS outcome
    FROM change_requests
    WHERE kind = 'delete_product' AND product_id IS NOT NULL
), accounts AS (
    SELECT DISTINCT customer_id AS id,
           CASE WHEN customer_id NOT IN (SELECT id FROM customer_accounts) THEN 'not_found'
                WHEN customer_id IN (SELECT customer_id FROM shop_orders) THEN 'refused'
                ELSE 'deleted' END AS outcome
    FROM change_requests
    WHERE kind = 'delete_account' AND customer_id IS NOT NULL
)
SELECT 'product_catalog' AS table_name, * FROM products
UNION ALL SELECT 'customer_accounts', * FROM accounts
UNION ALL SELECT 'product_reviews', id, 'cascaded'
FROM product_reviews
WHERE product_id IN (SELECT id FROM products WHERE outcome = 'deleted')
   OR customer_id IN (SELECT id FROM accounts WHERE outcome = 'deleted')
