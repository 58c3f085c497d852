WITH customers AS (
    SELECT customer_id AS id, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS lifetime_value
    FROM shop_orders
    WHERE total_amount IS NOT NULL AND customer_id IN (SELECT id FROM customer_accounts WHERE NOT deleted)
    GROUP BY ALL
)
SELECT id, lifetime_value,
       row_number() OVER ranked AS position,
       CAST(1 + 10 * (row_number() OVER ranked - 1) // count(*) OVER () AS INTEGER) AS decile,
       CAST(sum(lifetime_value) OVER ranked AS DECIMAL(30, 2)) AS running_value
FROM customers
WINDOW ranked AS (ORDER BY lifetime_value DESC, id)
