SELECT product_id,
       count(*) AS changes,
       CAST(stock_quantity + sum(delta) AS BIGINT) AS projected_stock,
       stock_quantity + sum(delta) < 0 AS overdrawn,
       max(sent_at) AS last_sent_at
FROM (SELECT DISTINCT * FROM change_requests) JOIN product_catalog ON id = product_id
WHERE kind = 'adjust_stock' AND delta IS NOT NULL
GROUP BY product_id, stock_quantity
