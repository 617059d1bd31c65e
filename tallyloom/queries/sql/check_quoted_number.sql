-- Each readable amount that came as a JSON string.
-- uses: typed_transactions
WITH faults (source_table, line_no, issue_type, column_name, raw_value) AS (
    SELECT 'transactions', line_no, 'amount_type_mismatch', 'amount', r.amount
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE quoted AND t.amount IS NOT NULL
)
FROM faults
