WITH sales AS (
    SELECT product_id, quantity, order_date,
           (SELECT epoch_us(max(order_date)) FROM shop_orders) - epoch_us(order_date) < 90 * 86400000000 AS recent
    FROM order_items JOIN shop_orders ON id = order_id
)
SELECT id, stock_quantity,
       CAST(coalesce(sum(quantity) FILTER (recent), 0) AS BIGINT) AS recent_units,
       90 * CAST(stock_quantity AS DOUBLE) / nullif(recent_units, 0) AS days_of_cover,
       max(order_date) AS last_sold_at
FROM product_catalog LEFT JOIN sales ON product_id = id
GROUP BY id, stock_quantity
