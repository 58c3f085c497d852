SELECT * FROM product_reviews WHERE rank IN (1, 2)
