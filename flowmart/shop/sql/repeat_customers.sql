SELECT customer_id AS id, count(*) AS order_count
FROM shop_orders
WHERE customer_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 5
