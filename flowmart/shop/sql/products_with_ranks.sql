SELECT product_catalog.id, name, rank, nullif(count(rank), 0) AS reviews
FROM product_catalog LEFT JOIN product_reviews ON product_id = product_catalog.id
GROUP BY ALL
