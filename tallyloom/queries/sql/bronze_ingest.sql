-- The records, malformed records and distinct keys of each delivered source.
-- uses: read_customers_csv, scan_csv, read_transactions_jsonl
WITH measured (source_table, records, malformed_records, distinct_keys) AS (
    SELECT 'customers', count(*), count(*) FILTER (malformed), count(DISTINCT customer_id)
    FROM read_customers_csv
    UNION ALL
    SELECT 'accounts', count(*), count(*) FILTER (malformed), count(DISTINCT account_id)
    FROM scan_csv
    UNION ALL
    SELECT 'transactions', count(*), count(*) FILTER (malformed), count(DISTINCT transaction_id)
    FROM read_transactions_jsonl
)
SELECT *, TIMESTAMP '2026-01-01' AS ingestion_timestamp FROM measured
