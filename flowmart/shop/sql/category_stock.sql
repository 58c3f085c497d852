SELECT category,
       count(id) AS products,
       count(*) FILTER (stock_quantity = 0) AS sold_out,
       CAST(coalesce(sum(stock_quantity), 0) AS BIGINT) AS units_in_stock,
       CAST(coalesce(sum(CAST(price AS DECIMAL(21, 2)) * stock_quantity), 0) AS DECIMAL(31, 2)) AS stock_value
FROM (VALUES ('coffee'), ('mug'), ('t-shirt')) AS categories (category)
LEFT JOIN product_catalog USING (category)
GROUP BY ALL
