-- The delivered lines behind each retained transaction, its account and that account's owner.
-- uses: parsed_customers as raw_customers, parsed_accounts as raw_accounts
-- uses: parsed_transactions as raw_transactions, silver_transactions
SELECT
    t.transaction_id, tl.file_name AS transaction_file, t.line_no AS transaction_line_no,
    TIMESTAMP '2026-01-01' AS transaction_ingested_at,
    nullif(trim(r.location.coordinates, ' '), '') AS coordinates,
    t.account_id, al.file_name AS account_file, a.line_no AS account_line_no,
    TIMESTAMP '2026-01-01' AS account_ingested_at,
    t.customer_id, cl.file_name AS customer_file, c.line_no AS customer_line_no,
    TIMESTAMP '2026-01-01' AS customer_ingested_at
FROM silver_transactions t
JOIN raw_transactions r ON r.line_no = t.line_no
JOIN transaction_lines tl ON tl.line_no = t.line_no
JOIN typed_accounts a ON a.account_id = t.account_id AND a.place = 1
JOIN account_lines al ON al.line_no = a.line_no
JOIN typed_customers c ON c.customer_id = t.customer_id AND c.place = 1
JOIN customer_lines cl ON cl.line_no = c.line_no
