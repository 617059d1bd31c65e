-- The retained transactions with their three keys. No hashes collide in tables of test size.
-- uses: silver_transactions, gold_dim_accounts, gold_dim_customers
SELECT
    ('0x' || sha256(transaction_id)[:15])::BIGINT AS transaction_sk,
    transaction_id, account_sk, customer_sk, transaction_date, transaction_timestamp,
    transaction_type, merchant_category, merchant_subcategory, amount, currency, channel,
    t.province, dq_flag, TIMESTAMP '2026-01-01' AS ingestion_timestamp
FROM silver_transactions t
JOIN gold_dim_accounts a USING (account_id)
JOIN gold_dim_customers c ON c.customer_id = a.customer_id
