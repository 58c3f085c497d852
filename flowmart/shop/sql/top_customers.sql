WITH buyers AS (
    SELECT customer_id AS id, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS total_spent
    FROM shop_orders
    GROUP BY ALL
)
SELECT name, id, total_orders, total_spent
FROM buyers JOIN customer_accounts USING (id)
ORDER BY total_orders DESC, id
LIMIT 3
