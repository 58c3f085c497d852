WITH members AS (
    SELECT id, deleted,
           first_value(id) OVER (PARTITION BY lower(trim(email, ' ')) ORDER BY coalesce(deleted, false), id) AS survivor_id,
           (SELECT count(*) FROM shop_orders WHERE customer_id = account.id) AS orders_before,
           (SELECT count(*) FROM product_reviews WHERE customer_id = account.id) AS reviews_before
    FROM customer_accounts AS account
    QUALIFY count(*) OVER (PARTITION BY lower(trim(email, ' '))) > 1
)
SELECT id, survivor_id, if(id = survivor_id, deleted, true) AS deleted, orders_before, reviews_before,
       CAST(if(id = survivor_id, sum(orders_before) OVER merged, 0) AS BIGINT) AS orders_after,
       CAST(if(id = survivor_id, sum(reviews_before) OVER merged, 0) AS BIGINT) AS reviews_after
FROM members
WINDOW merged AS (PARTITION BY survivor_id)
