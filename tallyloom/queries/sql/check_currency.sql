-- Each known currency that is not in its standard spelling.
-- uses: typed_transactions
WITH faults (source_table, line_no, issue_type, column_name, raw_value) AS (
    SELECT 'transactions', line_no, 'currency_variants', 'currency', r.currency
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.currency != r.currency
)
FROM faults
