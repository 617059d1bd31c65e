-- The orphans with no other fault whose account the daily extracts bring.
-- uses: checked_transactions, merge_account_updates
SELECT
    transaction_id, line_no, account_id, customer_ref AS customer_id, transaction_timestamp,
    transaction_type, amount, dq_flag
FROM checked_transactions
JOIN merge_account_updates USING (account_id)
WHERE reasons = ['orphaned_transactions']
