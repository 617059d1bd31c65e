-- Each type or channel that is not listed.
-- uses: typed_transactions
WITH faults (source_table, line_no, issue_type, column_name, raw_value) AS (
    SELECT 'transactions', line_no, 'out_of_domain', 'transaction_type', r.transaction_type
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.transaction_type NOT IN ('DEBIT', 'CREDIT', 'FEE', 'REVERSAL')
    UNION ALL
    SELECT 'transactions', line_no, 'out_of_domain', 'channel', r.channel
    FROM raw_transactions r JOIN typed_transactions t USING (line_no)
    WHERE t.channel NOT IN ('POS', 'APP', 'ATM', 'EFT', 'USSD', 'INTERNAL')
)
FROM faults
