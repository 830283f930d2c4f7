WITH keyed AS (
    SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, customer_id
    FROM customers
)
SELECT email_key, list_sort(list(customer_id)) AS customer_ids, COUNT(*) AS accounts
FROM keyed
WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key
HAVING COUNT(*) > 1
