WITH sign_ups AS (
    SELECT DISTINCT ON (email) *
    FROM new_accounts
    WHERE name IS NOT NULL AND email IS NOT NULL AND passwd_hash IS NOT NULL
    ORDER BY email, request_id
)
SELECT *, CAST(NULL AS BIGINT) AS request_id FROM customer_accounts
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM customer_accounts) + row_number() OVER (ORDER BY request_id),
       name, email, passwd_hash, TIMESTAMP '2025-01-08 00:00:00', false, request_id
FROM sign_ups ANTI JOIN customer_accounts USING (email)
