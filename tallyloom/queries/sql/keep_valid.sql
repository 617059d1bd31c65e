-- The transactions that pass all validity checks.
-- uses: transaction_validity_flags
SELECT transaction_id, account_id, transaction_date, amount, currency
FROM transaction_validity_flags
WHERE dq_is_valid
