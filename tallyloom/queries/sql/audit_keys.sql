-- Null and repeated keys, as delivered and in gold.
-- uses: gold_fact_transactions
WITH counted (table_name, key_column, row_count, filled, distinct_keys) AS (
    SELECT 'raw_customers', 'customer_id',
        count(*), count(customer_id), count(DISTINCT customer_id)
    FROM typed_customers
    UNION ALL
    SELECT 'raw_accounts', 'account_id',
        count(*), count(account_id), count(DISTINCT account_id)
    FROM typed_accounts
    UNION ALL
    SELECT 'raw_transactions', 'transaction_id',
        count(*), count(transaction_id), count(DISTINCT transaction_id)
    FROM typed_transactions
    UNION ALL
    SELECT 'dim_customers', 'customer_sk',
        count(*), count(customer_sk), count(DISTINCT customer_sk)
    FROM gold_dim_customers
    UNION ALL
    SELECT 'dim_customers', 'customer_id',
        count(*), count(customer_id), count(DISTINCT customer_id)
    FROM gold_dim_customers
    UNION ALL
    SELECT 'dim_accounts', 'account_sk',
        count(*), count(account_sk), count(DISTINCT account_sk)
    FROM gold_dim_accounts
    UNION ALL
    SELECT 'dim_accounts', 'account_id',
        count(*), count(account_id), count(DISTINCT account_id)
    FROM gold_dim_accounts
    UNION ALL
    SELECT 'fact_transactions', 'transaction_sk',
        count(*), count(transaction_sk), count(DISTINCT transaction_sk)
    FROM gold_fact_transactions
    UNION ALL
    SELECT 'fact_transactions', 'transaction_id',
        count(*), count(transaction_id), count(DISTINCT transaction_id)
    FROM gold_fact_transactions
)
SELECT
    table_name, key_column, row_count, row_count - filled AS null_keys, distinct_keys,
    filled - distinct_keys AS extra_rows, row_count = distinct_keys AS passed
FROM counted
