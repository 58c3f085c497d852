SELECT min(request_id) AS request_id, email
FROM new_accounts ANTI JOIN customer_accounts USING (email)
WHERE email IS NOT NULL
GROUP BY email
UNION
SELECT request_id, email FROM new_accounts WHERE email IS NULL
