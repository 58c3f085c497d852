SELECT * FROM shop_orders WHERE total_amount IS NOT NULL
ORDER BY total_amount DESC, id
LIMIT 10
