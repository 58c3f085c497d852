SELECT id, stock_quantity,
       CASE WHEN stock_quantity = 0 THEN 'sold_out' WHEN stock_quantity < 10 THEN 'low' ELSE 'in_stock' END AS status
FROM product_catalog
