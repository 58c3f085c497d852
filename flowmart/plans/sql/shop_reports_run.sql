WITH customers AS (
    SELECT customer_accounts.id, deleted, count(customer_id) AS orders, sum(total_amount) AS spent
    FROM customer_accounts LEFT JOIN shop_orders ON customer_id = customer_accounts.id
    GROUP BY ALL
), sold AS (
    SELECT category, customer_id, CAST(order_items.price AS DECIMAL(21, 2)) * quantity AS amount
    FROM order_items
    JOIN shop_orders ON shop_orders.id = order_id
    JOIN product_catalog ON product_catalog.id = product_id
)
SELECT 'top_customers' AS report, count(*) AS row_count, sum(spent) AS control_total
FROM (FROM customers WHERE orders > 0 ORDER BY orders DESC, id LIMIT 3)
UNION ALL SELECT 'order_details', count(*), sum(amount) FROM sold WHERE customer_id IN (SELECT id FROM customers)
UNION ALL SELECT 'category_revenue', count(DISTINCT category), sum(amount) FROM sold
UNION ALL SELECT 'customer_summary', count(*), sum(spent) FROM customers WHERE NOT deleted
UNION ALL SELECT 'customers_without_orders', count(*), NULL FROM customers WHERE orders = 0
UNION ALL SELECT 'product_popularity', count(DISTINCT id), CAST(sum(quantity) AS DECIMAL(38, 2))
          FROM product_catalog LEFT JOIN order_items ON product_id = id
