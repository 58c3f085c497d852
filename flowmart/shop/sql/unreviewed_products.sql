SELECT id, name FROM product_catalog WHERE id NOT IN (SELECT product_id FROM product_reviews)
