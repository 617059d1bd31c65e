-- Every delivered line with the run's ingestion time.
SELECT *, TIMESTAMP '2026-01-01' AS ingestion_timestamp
FROM (
    SELECT 'customers' AS source_table, line_no FROM raw_customers
    UNION ALL SELECT 'accounts', line_no FROM raw_accounts
    UNION ALL SELECT 'transactions', line_no FROM raw_transactions
)
