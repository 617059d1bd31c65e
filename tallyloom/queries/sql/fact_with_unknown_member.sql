-- The fact, plus the orphans that have no other fault, with keys of -1.
-- uses: checked_transactions, gold_fact_transactions
SELECT
    transaction_id, account_id,
    coalesce(account_sk, -1) AS account_sk,
    coalesce(customer_sk, -1) AS customer_sk,
    t.transaction_date, t.amount,
    if(len(reasons) = 0, t.dq_flag, 'ORPHANED_ACCOUNT') AS dq_flag
FROM checked_transactions t
LEFT JOIN gold_fact_transactions USING (transaction_id)
WHERE len(reasons) = 0 OR reasons = ['orphaned_transactions']
