SELECT shop_orders.id, order_date, total_amount, name, email
FROM shop_orders JOIN customer_accounts ON customer_accounts.id = customer_id
