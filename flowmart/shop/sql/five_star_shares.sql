SELECT product_id, ((20000 * count(*) FILTER (rank = 5) // count(*) + 1) // 2) / 100 AS percentage
FROM product_reviews
GROUP BY ALL
