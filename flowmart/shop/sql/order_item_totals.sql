SELECT order_id, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(price AS DECIMAL(21, 2)) * quantity) AS DECIMAL(31, 2)) AS amount
FROM order_items
GROUP BY ALL
