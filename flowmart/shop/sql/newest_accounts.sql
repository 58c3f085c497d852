SELECT id, name, created_at FROM customer_accounts
ORDER BY created_at DESC NULLS LAST, id
