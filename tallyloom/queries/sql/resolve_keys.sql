-- The dimension keys that each raw transaction's account leads to.
-- uses: typed_transactions, gold_dim_accounts, gold_dim_customers
SELECT line_no, account_id, account_sk, customer_sk
FROM typed_transactions
LEFT JOIN gold_dim_accounts USING (account_id)
LEFT JOIN gold_dim_customers USING (customer_id)
