-- The accounts, numbered by id.
-- uses: silver_accounts
SELECT
    row_number() OVER (ORDER BY account_id) AS account_sk,
    account_id, customer_ref AS customer_id, account_type, account_status, open_date, product_tier,
    digital_channel, if(account_type = 'CREDIT', credit_limit, NULL) AS credit_limit,
    current_balance, last_activity_date
FROM silver_accounts
