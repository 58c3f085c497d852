SELECT CAST(rank AS SMALLINT) AS rank, meaning, count(id) AS reviews
FROM (VALUES (1, 'poor'), (2, 'weak'), (3, 'fair'), (4, 'good'), (5, 'excellent')) AS ranks (rank, meaning)
LEFT JOIN product_reviews USING (rank)
GROUP BY ALL
