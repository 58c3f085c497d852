WITH totals AS (
    SELECT customer_id, CAST(100 * sum(total_amount) AS HUGEINT) AS cents, count(*) AS orders
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id,
       CAST(sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) / 100 AS DECIMAL(10, 2)) AS mean_total,
       CAST(sign(cents) * ((abs(cents) + 50 * orders) // (100 * orders)) AS BIGINT) AS whole_total
FROM totals
