SELECT DISTINCT request_id, name, email, TIMESTAMP '2025-01-08 00:00:00' AS created_at, false AS deleted
FROM new_accounts
