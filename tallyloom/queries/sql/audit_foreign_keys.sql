-- Rows that name no existing parent, as delivered and in gold.
-- uses: gold_fact_transactions
WITH counted (child_table, child_column, child_rows, null_rows, dangling_rows, dangling_keys) AS (
    SELECT 'raw_transactions', 'account_id', count(*), count(*) - count(child.account_id),
        count(child.account_id) FILTER (parent.id IS NULL),
        count(DISTINCT child.account_id) FILTER (parent.id IS NULL)
    FROM typed_transactions child
    LEFT JOIN (SELECT DISTINCT account_id AS id FROM typed_accounts) parent
        ON parent.id = child.account_id
    UNION ALL
    SELECT 'raw_accounts', 'customer_ref', count(*), count(*) - count(child.customer_ref),
        count(child.customer_ref) FILTER (parent.id IS NULL),
        count(DISTINCT child.customer_ref) FILTER (parent.id IS NULL)
    FROM typed_accounts child
    LEFT JOIN (SELECT DISTINCT customer_id AS id FROM typed_customers) parent
        ON parent.id = child.customer_ref
    UNION ALL
    SELECT 'fact_transactions', 'account_sk', count(*), count(*) - count(child.account_sk),
        count(child.account_sk) FILTER (parent.id IS NULL),
        count(DISTINCT child.account_sk) FILTER (parent.id IS NULL)
    FROM gold_fact_transactions child
    LEFT JOIN (SELECT DISTINCT account_sk AS id FROM gold_dim_accounts) parent
        ON parent.id = child.account_sk
    UNION ALL
    SELECT 'fact_transactions', 'customer_sk', count(*), count(*) - count(child.customer_sk),
        count(child.customer_sk) FILTER (parent.id IS NULL),
        count(DISTINCT child.customer_sk) FILTER (parent.id IS NULL)
    FROM gold_fact_transactions child
    LEFT JOIN (SELECT DISTINCT customer_sk AS id FROM gold_dim_customers) parent
        ON parent.id = child.customer_sk
    UNION ALL
    SELECT 'dim_accounts', 'customer_id', count(*), count(*) - count(child.customer_id),
        count(child.customer_id) FILTER (parent.id IS NULL),
        count(DISTINCT child.customer_id) FILTER (parent.id IS NULL)
    FROM gold_dim_accounts child
    LEFT JOIN (SELECT DISTINCT customer_id AS id FROM gold_dim_customers) parent
        ON parent.id = child.customer_id
)
SELECT *, null_rows + dangling_rows = 0 AS passed FROM counted
