-- The latest copy of each account, if its owner is known.
-- uses: typed_accounts, silver_customers
SELECT
    account_id, customer_ref, account_type, account_status, open_date, product_tier,
    mobile_number, digital_channel, credit_limit, current_balance, last_activity_date
FROM typed_accounts
WHERE account_id IS NOT NULL AND place = 1
    AND customer_ref IN (SELECT customer_id FROM silver_customers)
