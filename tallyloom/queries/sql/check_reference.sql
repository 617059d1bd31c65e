-- Each kept account or transaction whose named parent is not in silver.
-- uses: checked_transactions
SELECT 'accounts' AS source_table, line_no, account_id AS record_key, customer_ref AS parent_key
FROM typed_accounts
ANTI JOIN silver_customers ON customer_ref = customer_id
WHERE account_id IS NOT NULL AND place = 1 AND customer_ref IS NOT NULL
UNION ALL
SELECT 'transactions', line_no, transaction_id, account_id
FROM checked_transactions
WHERE transaction_id IS NOT NULL AND list_contains(issues, 'orphaned_transactions')
