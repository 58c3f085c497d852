SELECT DISTINCT request_id, id, name, product_catalog.stock_quantity
FROM new_products JOIN product_catalog USING (name)
