WITH sums AS (
    SELECT id, total_amount, count(order_id) AS item_count, count(quantity + price) AS complete_items,
           CAST(sum(CAST(price AS DECIMAL(21, 2)) * quantity) AS DECIMAL(31, 2)) AS items_total
    FROM shop_orders LEFT JOIN order_items ON order_id = id
    GROUP BY ALL
)
SELECT id AS order_id,
       CASE WHEN item_count = 0 THEN 'no_items'
            WHEN total_amount IS NULL THEN 'no_total'
            WHEN complete_items < item_count THEN 'incomplete_items'
            WHEN total_amount <> items_total THEN 'differs' END AS problem,
       item_count, total_amount, items_total,
       CAST(total_amount - items_total AS DECIMAL(32, 2)) AS difference
FROM sums
WHERE problem IS NOT NULL
