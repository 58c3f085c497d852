WITH buyers AS (
    SELECT customer_id AS id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS lifetime_value,
           max(order_date) AS last_order_date
    FROM shop_orders
    GROUP BY ALL
)
SELECT name, email, coalesce(orders, 0) AS order_count, lifetime_value, last_order_date
FROM customer_accounts LEFT JOIN buyers USING (id)
WHERE NOT deleted
ORDER BY lifetime_value DESC NULLS LAST, id
