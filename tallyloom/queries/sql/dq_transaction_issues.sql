-- Every raw transaction with all its issues.
-- uses: checked_transactions
SELECT line_no, transaction_id, nullif(array_to_string(issues, ','), '') AS issues
FROM checked_transactions
