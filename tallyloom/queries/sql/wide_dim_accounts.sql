-- All delivered accounts with all their fields, numbered by id.
-- uses: conform_accounts
SELECT row_number() OVER (ORDER BY account_id) AS account_sk, * RENAME (customer_ref AS customer_id)
FROM conform_accounts
