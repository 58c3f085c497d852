SELECT id AS customer_id, name AS customer_name FROM customer_accounts
