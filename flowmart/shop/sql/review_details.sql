SELECT product_reviews.id, product_catalog.name AS product_name, customer_accounts.name AS customer_name, rank, review
FROM product_reviews
JOIN product_catalog ON product_catalog.id = product_id
JOIN customer_accounts ON customer_accounts.id = customer_id
