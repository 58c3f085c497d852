WITH requests AS (SELECT DISTINCT request_id, product_id, delta FROM change_requests WHERE kind = 'adjust_stock'),
net AS (
    SELECT id, stock_quantity AS old_stock, CAST(coalesce(sum(delta), 0) AS BIGINT) AS net_delta
    FROM product_catalog LEFT JOIN requests ON product_id = id
    GROUP BY ALL
)
SELECT *, old_stock + net_delta NOT BETWEEN 0 AND 2147483647 AS refused,
       CAST(if(refused, old_stock, old_stock + net_delta) AS INTEGER) AS stock_quantity
FROM net
