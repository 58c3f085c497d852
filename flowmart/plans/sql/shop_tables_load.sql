WITH products AS (
    SELECT id FROM product_catalog
    WHERE length(name) <= 100 AND category IN ('coffee', 'mug', 't-shirt') AND price > 0 AND stock_quantity >= 0
), accounts AS (
    SELECT min(id) FROM customer_accounts GROUP BY email
), reviews AS (
    SELECT id FROM product_reviews
    WHERE rank BETWEEN 1 AND 5 AND product_id IN (FROM products) AND customer_id IN (FROM accounts)
), headers AS (
    SELECT id FROM shop_orders
    WHERE regexp_full_match(id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND (customer_id IS NULL OR customer_id IN (FROM accounts))
), items AS (
    SELECT order_id FROM order_items
    WHERE coalesce(quantity, 1) > 0 AND order_id IN (FROM headers) AND product_id IN (FROM products)
), counts (table_name, loaded_rows, offered_rows) AS (
    SELECT 'products.catalog', (SELECT count(*) FROM products), count(*) FROM product_catalog
    UNION ALL SELECT 'products.reviews', (SELECT count(*) FROM reviews), count(*) FROM product_reviews
    UNION ALL SELECT 'customers.accounts', (SELECT count(*) FROM accounts), count(*) FROM customer_accounts
    UNION ALL SELECT 'sales.orders', (SELECT count(*) FROM headers), count(*) FROM shop_orders
    UNION ALL SELECT 'sales.order_items', (SELECT count(*) FROM items), count(*) FROM order_items
)
SELECT table_name, loaded_rows, offered_rows - loaded_rows AS rejected_rows FROM counts
