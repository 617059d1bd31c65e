-- Silver transactions built from all the delivered text at once, with the file of each.
-- uses: parsed_customers as raw_customers, parsed_accounts as raw_accounts
-- uses: parsed_transactions as raw_transactions, silver_transactions
SELECT
    transaction_id, account_id, customer_id, transaction_timestamp, transaction_type, amount,
    dq_flag, file_name
FROM silver_transactions
JOIN transaction_lines USING (line_no)
