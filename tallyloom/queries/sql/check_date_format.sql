-- Each readable date that is not written as yyyy-MM-dd.
-- uses: typed_customers, typed_accounts, typed_transactions
WITH faults (source_table, line_no, issue_type, column_name, raw_value) AS (
    SELECT 'customers', line_no, 'date_format_inconsistency', 'dob', r.dob
    FROM raw_customers r JOIN typed_customers t USING (line_no)
    WHERE t.dob IS NOT NULL AND dob_text NOT LIKE '____-__-__'
    UNION ALL
    SELECT 'accounts', line_no, 'date_format_inconsistency', 'open_date', r.open_date
    FROM raw_accounts r JOIN typed_accounts t USING (line_no)
    WHERE t.open_date IS NOT NULL AND open_text NOT LIKE '____-__-__'
    UNION ALL
    SELECT
        'accounts', line_no, 'date_format_inconsistency',
        'last_activity_date', r.last_activity_date
    FROM raw_accounts r JOIN typed_accounts t USING (line_no)
    WHERE t.last_activity_date IS NOT NULL AND last_activity_text NOT LIKE '____-__-__'
    UNION ALL
    SELECT
        'transactions', line_no, 'date_format_inconsistency',
        'transaction_date', r.transaction_date
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.transaction_date IS NOT NULL AND date_text NOT LIKE '____-__-__'
)
FROM faults
