-- The lines of each source that have no key.
-- uses: typed_customers, typed_accounts, typed_transactions
SELECT 'customers' AS source_table, line_no FROM typed_customers WHERE customer_id IS NULL
UNION ALL SELECT 'accounts', line_no FROM typed_accounts WHERE account_id IS NULL
UNION ALL SELECT 'transactions', line_no FROM typed_transactions WHERE transaction_id IS NULL
