SELECT * REPLACE (if(stock_quantity = 0, 25, stock_quantity) AS stock_quantity) FROM product_catalog
