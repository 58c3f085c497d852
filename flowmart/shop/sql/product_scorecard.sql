WITH bought AS (
    SELECT DISTINCT product_id, customer_id, true AS verified FROM order_items JOIN shop_orders ON id = order_id
), reviews AS (
    SELECT product_id, rank, verified FROM product_reviews LEFT JOIN bought USING (product_id, customer_id)
)
SELECT id, name,
       count(rank) AS review_count,
       avg(rank) AS avg_rank,
       count(verified) AS verified_count,
       avg(rank) FILTER (verified) AS verified_avg_rank,
       (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT)
        FROM order_items WHERE order_items.product_id = id) AS units_sold
FROM product_catalog LEFT JOIN reviews ON product_id = id
GROUP BY id, name
