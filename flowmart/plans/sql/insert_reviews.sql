SELECT *, CAST(NULL AS BIGINT) AS request_id FROM product_reviews
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM product_reviews) + row_number() OVER (ORDER BY request_id),
       product_id, customer_id, review, CAST(rank AS SMALLINT), request_id
FROM (SELECT DISTINCT * FROM change_requests)
WHERE kind = 'add_review' AND review IS NOT NULL AND rank BETWEEN 1 AND 5
  AND product_id IN (SELECT id FROM product_catalog) AND customer_id IN (SELECT id FROM customer_accounts)
