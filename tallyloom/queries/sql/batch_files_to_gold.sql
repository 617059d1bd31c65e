-- The fact built from the delivered text, read through its dimensions.
-- uses: parsed_customers as raw_customers, parsed_accounts as raw_accounts
-- uses: parsed_transactions as raw_transactions, gold_fact_transactions
SELECT
    transaction_id, account_sk, customer_sk, account_id, account_type, c.customer_id, age_band,
    transaction_timestamp, transaction_type, merchant_subcategory, amount, currency, f.province,
    dq_flag
FROM gold_fact_transactions f
JOIN gold_dim_accounts USING (account_sk)
JOIN gold_dim_customers c USING (customer_sk)
