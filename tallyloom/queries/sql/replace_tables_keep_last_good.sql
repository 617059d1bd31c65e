-- Four tables as they are until a replacement succeeds, and as their successors are.
-- uses: merge_account_updates, fact_with_unknown_member
WITH versions AS (
    SELECT false AS replaced, 'accounts' AS table_name, count(*) AS n, sum(current_balance) AS money
    FROM silver_accounts
    UNION ALL SELECT true, 'accounts', count(*), sum(current_balance) FROM merge_account_updates
    UNION ALL SELECT false, 'dim_customers', count(*), 0 FROM gold_dim_customers
    UNION ALL SELECT true, 'dim_customers', count(*) + 1, 0 FROM gold_dim_customers
    UNION ALL SELECT false, 'dim_accounts', count(*), sum(current_balance) FROM gold_dim_accounts
    UNION ALL SELECT true, 'dim_accounts', count(*) + 1, sum(current_balance) FROM gold_dim_accounts
    UNION ALL SELECT false, 'fact_transactions', count(*), sum(amount) FROM gold_fact_transactions
    UNION ALL SELECT true, 'fact_transactions', count(*), sum(amount) FROM fact_with_unknown_member
)
SELECT
    unnest(if(replaced, ['after_retry'], ['before', 'after_failure'])) AS moment,
    table_name, n AS row_count, n AS distinct_keys,
    coalesce(money, 0)::DECIMAL(28, 2) AS total_money
FROM versions
