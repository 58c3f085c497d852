SELECT * REPLACE (
    CASE WHEN id IN (SELECT customer_id FROM change_requests WHERE kind = 'soft_delete')
         THEN true ELSE deleted END AS deleted
)
FROM customer_accounts
