-- The rows of each source, as delivered and in silver.
-- uses: silver_transactions
SELECT 'customers_raw' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'accounts_raw', count(*) FROM raw_accounts
UNION ALL SELECT 'transactions_raw', count(*) FROM raw_transactions
UNION ALL SELECT 'customers_silver', count(*) FROM silver_customers
UNION ALL SELECT 'accounts_silver', count(*) FROM silver_accounts
UNION ALL SELECT 'transactions_silver', count(*) FROM silver_transactions
