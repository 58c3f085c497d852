SELECT id, email, created_at
FROM customer_accounts
WHERE NOT deleted AND (created_at IS NULL OR email <> trim(email, ' '))
