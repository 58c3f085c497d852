SELECT name FROM customer_accounts ANTI JOIN shop_orders ON customer_id = customer_accounts.id
