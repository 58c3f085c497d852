WITH sales AS (
    SELECT product_id, quantity, order_items.price AS paid, product_catalog.price AS list_price
    FROM order_items JOIN product_catalog ON id = product_id
    WHERE order_items.price IS NOT NULL
)
SELECT product_id, list_price,
       count(*) AS priced_items,
       count(*) FILTER (paid < list_price) AS below_list,
       count(*) FILTER (paid > list_price) AS above_list,
       list_sort(list(paid))[(count(*) + 1) // 2] AS median_price,
       CAST(coalesce(sum(CAST(paid - list_price AS DECIMAL(22, 2)) * quantity), 0) AS DECIMAL(32, 2)) AS revenue_gap
FROM sales
GROUP BY product_id, list_price
