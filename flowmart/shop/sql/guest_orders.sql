SELECT id, order_date, total_amount FROM shop_orders WHERE customer_id IS NULL AND total_amount IS NOT NULL
