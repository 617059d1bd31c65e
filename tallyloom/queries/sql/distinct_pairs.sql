-- Each pair of account and owner that was ever delivered.
-- uses: typed_accounts
SELECT DISTINCT account_id, customer_ref
FROM typed_accounts
WHERE account_id IS NOT NULL AND customer_ref IS NOT NULL
