SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start,
       category,
       count(*) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * lines.price), 0) AS DECIMAL(38, 2)) AS amount
FROM (SELECT DISTINCT * FROM new_order_items) AS lines
JOIN (SELECT DISTINCT request_id, sent_at FROM new_orders) USING (request_id)
JOIN product_catalog ON id = product_id
WHERE sent_at IS NOT NULL AND quantity BETWEEN 1 AND 2147483647
GROUP BY ALL
