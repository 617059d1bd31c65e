-- Each value that must be readable and is not.
-- uses: typed_transactions
WITH faults (source_table, line_no, issue_type, column_name, raw_value) AS (
    SELECT 'transactions', line_no, 'amount_cast_failed', 'amount', r.amount
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE amount_text IS NOT NULL AND t.amount IS NULL
    UNION ALL
    SELECT 'transactions', line_no, 'unparseable_date', 'transaction_date', r.transaction_date
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE date_text IS NOT NULL AND t.transaction_date IS NULL
    UNION ALL
    SELECT 'transactions', line_no, 'unparseable_time', 'transaction_time', r.transaction_time
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE time_text IS NOT NULL AND time_of_day IS NULL
    UNION ALL
    SELECT 'transactions', line_no, 'unknown_currency', 'currency', r.currency
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE currency_code IS NOT NULL AND t.currency IS NULL
)
FROM faults
