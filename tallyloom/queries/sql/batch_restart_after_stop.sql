-- The rows and keys of the star, which both attempts must leave.
-- uses: gold_fact_transactions
WITH star (table_name, row_count, distinct_keys, key_total) AS (
    SELECT 'dim_customers', count(*), count(DISTINCT customer_sk), sum(customer_sk)
    FROM gold_dim_customers
    UNION ALL
    SELECT 'dim_accounts', count(*), count(DISTINCT account_sk), sum(account_sk)
    FROM gold_dim_accounts
    UNION ALL
    SELECT 'fact_transactions', count(*), count(DISTINCT transaction_sk), sum(account_sk)
    FROM gold_fact_transactions
)
SELECT
    unnest(['restarted', 'repeated']) AS attempt, table_name, row_count, distinct_keys,
    coalesce(key_total, 0)::BIGINT AS key_sum
FROM star
