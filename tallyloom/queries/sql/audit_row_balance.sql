-- Raw rows and money against those in gold and in the quarantine.
-- uses: dq_quarantine, gold_fact_transactions
WITH delivered AS (
    SELECT source_table, line_no, money FROM checked_dimensions
    UNION ALL
    SELECT 'transactions', line_no, amount FROM typed_transactions
), parts (source_table, part, money) AS (
    SELECT unnest(['customers', 'accounts', 'transactions']), NULL, NULL
    UNION ALL SELECT source_table, 'raw', money FROM delivered
    UNION ALL SELECT 'customers', 'loaded', 0 FROM gold_dim_customers
    UNION ALL SELECT 'accounts', 'loaded', current_balance FROM gold_dim_accounts
    UNION ALL SELECT 'transactions', 'loaded', amount FROM gold_fact_transactions
    UNION ALL
    SELECT source_table, if(reasons LIKE 'duplicate%', 'copy', 'other'), money
    FROM dq_quarantine
    JOIN delivered USING (source_table, line_no)
)
SELECT
    source_table,
    count(*) FILTER (part = 'raw') AS raw_rows,
    count(*) FILTER (part = 'loaded') AS loaded_rows,
    count(*) FILTER (part = 'copy') AS duplicate_rows,
    count(*) FILTER (part = 'other') AS excluded_rows,
    coalesce(sum(money) FILTER (part = 'raw'), 0)::DECIMAL(28, 2) AS raw_money,
    coalesce(sum(money) FILTER (part = 'loaded'), 0)::DECIMAL(28, 2) AS loaded_money,
    coalesce(sum(money) FILTER (part IN ('copy', 'other')), 0)::DECIMAL(28, 2) AS removed_money,
    raw_rows = loaded_rows + duplicate_rows + excluded_rows
        AND raw_money = loaded_money + removed_money AS balanced
FROM parts
GROUP BY source_table
