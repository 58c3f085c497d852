SELECT * FROM product_catalog
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM product_catalog) + row_number() OVER (ORDER BY request_id),
       name, description, category, CAST(price AS DECIMAL(10, 2)), 0
FROM (SELECT DISTINCT * FROM new_products)
WHERE length(name) <= 100 AND description IS NOT NULL AND category IN ('coffee', 'mug', 't-shirt')
  AND price > 0 AND price < 100000000
