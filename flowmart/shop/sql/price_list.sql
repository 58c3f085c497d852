SELECT category, id, name, price FROM product_catalog
ORDER BY category, price DESC, id
