-- Each required value that is missing.
-- uses: typed_customers, typed_accounts, typed_transactions
WITH faults (source_table, line_no, issue_type, column_name, raw_value) AS (
    SELECT 'customers', line_no, 'null_customer_id', 'customer_id', r.customer_id
    FROM raw_customers r JOIN typed_customers t USING (line_no)
    WHERE t.customer_id IS NULL
    UNION ALL
    SELECT 'accounts', line_no, 'null_account_id', 'account_id', r.account_id
    FROM raw_accounts r JOIN typed_accounts t USING (line_no)
    WHERE t.account_id IS NULL
    UNION ALL
    SELECT 'transactions', line_no, 'missing_required', 'transaction_id', r.transaction_id
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.transaction_id IS NULL
    UNION ALL
    SELECT 'transactions', line_no, 'missing_required', 'account_id', r.account_id
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.account_id IS NULL
    UNION ALL
    SELECT 'transactions', line_no, 'missing_required', 'transaction_date', r.transaction_date
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.date_text IS NULL
    UNION ALL
    SELECT 'transactions', line_no, 'missing_required', 'transaction_time', r.transaction_time
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.time_text IS NULL
    UNION ALL
    SELECT 'transactions', line_no, 'missing_required', 'transaction_type', r.transaction_type
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.transaction_type IS NULL
    UNION ALL
    SELECT 'transactions', line_no, 'missing_required', 'amount', r.amount
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.amount_text IS NULL
    UNION ALL
    SELECT 'transactions', line_no, 'missing_required', 'currency', r.currency
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.currency_code IS NULL
    UNION ALL
    SELECT 'transactions', line_no, 'missing_required', 'channel', r.channel
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.channel IS NULL
)
FROM faults
