WITH judged AS (
    SELECT request_id,
           name IS NOT NULL AND email IS NOT NULL AND passwd_hash IS NOT NULL AS complete,
           CASE WHEN NOT complete
                    THEN concat_ws(', ', if(name IS NULL, 'name: null', NULL), if(email IS NULL, 'email: null', NULL),
                                   if(passwd_hash IS NULL, 'passwd_hash: null', NULL))
                WHEN email IN (SELECT email FROM customer_accounts)
                     OR row_number() OVER (PARTITION BY email, complete ORDER BY request_id) > 1
                    THEN 'key_taken' END AS reason
    FROM (SELECT DISTINCT * FROM new_accounts)
)
SELECT request_id,
       if(reason IS NULL, (SELECT coalesce(max(id), 0) FROM customer_accounts), NULL)
           + row_number() OVER (PARTITION BY reason ORDER BY request_id) AS id,
       if(reason IS NULL, TIMESTAMP '2025-01-08 00:00:00', NULL) AS created_at,
       reason
FROM judged
