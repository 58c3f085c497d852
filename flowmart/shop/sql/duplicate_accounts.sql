WITH keyed AS (SELECT id, email, lower(trim(email, ' ')) AS email_key FROM customer_accounts)
SELECT *, min(id) OVER alike AS first_id, count(*) OVER alike AS group_size
FROM keyed
WINDOW alike AS (PARTITION BY email_key)
QUALIFY group_size > 1
