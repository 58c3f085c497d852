SELECT product_id, count(*) AS items, count(quantity) AS with_quantity, count(price) AS with_price
FROM order_items
GROUP BY ALL
