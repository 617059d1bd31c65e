-- Every count in the quality report.
-- uses: dq_issue_summary, gold_fact_transactions
SELECT 'source_record_counts' AS section, 'customers_raw' AS name, count(*) AS record_count
FROM raw_customers
UNION ALL SELECT 'source_record_counts', 'accounts_raw', count(*) FROM raw_accounts
UNION ALL SELECT 'source_record_counts', 'transactions_raw', count(*) FROM raw_transactions
UNION ALL SELECT 'gold_layer_record_counts', 'dim_customers', count(*) FROM gold_dim_customers
UNION ALL SELECT 'gold_layer_record_counts', 'dim_accounts', count(*) FROM gold_dim_accounts
UNION ALL
SELECT 'gold_layer_record_counts', 'fact_transactions', count(*) FROM gold_fact_transactions
UNION ALL SELECT 'summary', 'total_records', count(*) FROM gold_fact_transactions
UNION ALL SELECT 'summary', 'clean_records', count(*) - count(dq_flag) FROM gold_fact_transactions
UNION ALL SELECT 'summary', 'flagged_records', count(dq_flag) FROM gold_fact_transactions
UNION ALL
SELECT 'flag_counts', dq_flag, count(*) FROM gold_fact_transactions
WHERE dq_flag IS NOT NULL
GROUP BY dq_flag
UNION ALL
SELECT 'dq_issues', source_table || '.' || issue_type, records_affected FROM dq_issue_summary
