WITH eligible AS (
    SELECT lower(order_id) AS order_id, product_id, quantity, price, line_id
    FROM new_order_items JOIN new_orders USING (request_id)
    WHERE lower(order_id) IN (SELECT id FROM shop_orders) AND product_id IN (SELECT id FROM product_catalog)
      AND coalesce(quantity, 1) BETWEEN 1 AND 2147483647 AND abs(coalesce(price, 0)) < 100000000
    QUALIFY row_number() OVER (PARTITION BY lower(order_id), product_id ORDER BY line_id) = 1
)
SELECT *, CAST(NULL AS BIGINT) AS line_id FROM order_items
UNION ALL
SELECT order_id, product_id, CAST(quantity AS INTEGER), CAST(price AS DECIMAL(10, 2)), line_id
FROM eligible ANTI JOIN order_items USING (order_id, product_id)
