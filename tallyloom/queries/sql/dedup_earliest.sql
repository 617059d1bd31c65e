-- The line of each transaction's earliest copy.
-- uses: typed_transactions
SELECT transaction_id, transaction_timestamp, line_no
FROM typed_transactions
WHERE transaction_id IS NOT NULL AND place = 1
