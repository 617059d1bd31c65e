-- The rows and the money of every table that a whole run writes.
-- uses: dq_quarantine, gold_fact_transactions, stream_current_balances, stream_recent_transactions
WITH tables (layer, table_name, row_count, money) AS (
    SELECT 'bronze', 'customers', count(*), NULL FROM raw_customers
    UNION ALL
    SELECT 'bronze', 'accounts', count(*), NULL FROM raw_accounts
    UNION ALL
    SELECT 'bronze', 'transactions', count(*), NULL FROM raw_transactions
    UNION ALL
    SELECT 'bronze', 'quarantine', count(*), NULL FROM dq_quarantine
    UNION ALL
    SELECT 'silver', 'customers', count(*), NULL FROM silver_customers
    UNION ALL
    SELECT 'silver', 'accounts', count(*), coalesce(sum(current_balance), 0)
    FROM silver_accounts
    UNION ALL
    SELECT 'silver', 'transactions', count(*), coalesce(sum(amount), 0)
    FROM silver_transactions
    UNION ALL
    SELECT 'silver', 'account_customer_link', count(*), NULL FROM account_customer_link
    UNION ALL
    SELECT 'gold', 'dim_customers', count(*), NULL FROM gold_dim_customers
    UNION ALL
    SELECT 'gold', 'dim_accounts', count(*), coalesce(sum(current_balance), 0)
    FROM gold_dim_accounts
    UNION ALL
    SELECT 'gold', 'fact_transactions', count(*), coalesce(sum(amount), 0)
    FROM gold_fact_transactions
    UNION ALL
    SELECT 'stream_gold', 'current_balances', count(*), coalesce(sum(current_balance), 0)
    FROM stream_current_balances
    UNION ALL
    SELECT 'stream_gold', 'recent_transactions', count(*), coalesce(sum(amount), 0)
    FROM stream_recent_transactions
)
SELECT layer, table_name, row_count, money::DECIMAL(28, 2) AS total_money FROM tables
