SELECT DISTINCT request_id, product_id, stock_quantity
FROM change_requests JOIN product_catalog ON id = product_id
WHERE kind = 'adjust_stock'
