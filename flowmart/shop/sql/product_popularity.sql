SELECT name, category, price,
       (SELECT CAST(sum(quantity) AS BIGINT) FROM order_items WHERE product_id = id) AS total_sold
FROM product_catalog
ORDER BY total_sold DESC NULLS LAST, price DESC, id
