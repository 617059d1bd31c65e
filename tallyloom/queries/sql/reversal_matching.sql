-- Each reversal with the latest debit of its account and amount in the 30 days before.
-- uses: silver_transactions
WITH matched AS (
    SELECT
        r.transaction_id AS reversal_id, r.account_id, r.amount, d.transaction_id AS debit_id,
        date_diff('second', d.transaction_timestamp, r.transaction_timestamp) AS delay_seconds
    FROM (FROM silver_transactions WHERE transaction_type = 'REVERSAL') r
    LEFT JOIN (FROM silver_transactions WHERE transaction_type = 'DEBIT') d
        ON d.account_id = r.account_id AND d.amount = r.amount
        AND d.transaction_timestamp < r.transaction_timestamp
        AND d.transaction_timestamp >= r.transaction_timestamp - INTERVAL 30 DAYS
    QUALIFY row_number() OVER (
        PARTITION BY r.transaction_id ORDER BY d.transaction_timestamp DESC, d.transaction_id DESC
    ) = 1
)
SELECT *, nullif(count(debit_id) OVER (PARTITION BY debit_id), 0) AS reversals_of_debit
FROM matched
