-- The retained and the released transactions, each with its account as the extracts left it.
-- uses: silver_transactions, replay_quarantined_orphans, extend_account_keys, gold_dim_customers
SELECT
    ('0x' || sha256(transaction_id)[:15])::BIGINT AS transaction_sk,
    transaction_id, account_sk, customer_sk, account_id, account_status, current_balance,
    transaction_timestamp, amount, dq_flag, released
FROM (
    SELECT *, false AS released FROM silver_transactions
    UNION ALL BY NAME
    SELECT *, true AS released FROM replay_quarantined_orphans
)
JOIN merge_account_updates a USING (account_id)
JOIN extend_account_keys USING (account_id)
JOIN gold_dim_customers c ON c.customer_id = a.customer_ref
