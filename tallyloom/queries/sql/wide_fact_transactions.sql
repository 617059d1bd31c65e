-- The valid transactions with both keys, which are null for orphans.
-- uses: transaction_validity_flags, typed_accounts, wide_dim_customers
WITH accounts AS (
    SELECT row_number() OVER (ORDER BY account_id) AS account_sk, account_id, customer_ref
    FROM typed_accounts
    WHERE account_id IS NOT NULL AND place = 1
)
SELECT
    transaction_id, account_sk, customer_sk, account_id, customer_ref AS customer_id,
    transaction_date, transaction_time, transaction_timestamp, transaction_type, merchant_category,
    amount, currency, channel, location_province, location_city, latitude, longitude, dq_is_valid
FROM transaction_validity_flags
LEFT JOIN accounts USING (account_id)
LEFT JOIN wide_dim_customers c ON c.customer_id = customer_ref
WHERE dq_is_valid
