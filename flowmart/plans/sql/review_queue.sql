SELECT *, (SELECT coalesce(max(id), 0) FROM product_reviews) + row_number() OVER (ORDER BY request_id) AS id
FROM (SELECT DISTINCT request_id, product_id, customer_id, review, rank FROM change_requests WHERE kind = 'add_review')
