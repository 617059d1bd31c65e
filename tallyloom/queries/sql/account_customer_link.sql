-- Each retained account with its owner.
-- uses: silver_accounts
SELECT account_id, customer_ref AS customer_id FROM silver_accounts
