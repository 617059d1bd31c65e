-- The balance after each transaction: the extract's, less everything later.
-- uses: silver_transactions
SELECT
    transaction_id, account_id, row_number() OVER in_order AS entry_no, transaction_timestamp,
    if(transaction_type IN ('CREDIT', 'REVERSAL'), amount, -amount) AS signed_amount,
    (coalesce(current_balance, 0) - coalesce(sum(signed_amount) OVER (
        in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
    )::DECIMAL(28, 2) AS balance_after
FROM silver_transactions
JOIN silver_accounts USING (account_id)
WINDOW in_order AS (PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id)
