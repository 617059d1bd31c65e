-- Each account's heaviest 24 hours of debits.
-- uses: silver_transactions
WITH windows AS (
    SELECT
        account_id, transaction_timestamp, count(*) OVER past_day AS debits,
        sum(amount) OVER past_day AS spent
    FROM silver_transactions
    WHERE transaction_type = 'DEBIT'
    WINDOW past_day AS (
        PARTITION BY account_id ORDER BY transaction_timestamp
        RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW)
)
SELECT
    account_id, count(*) AS debit_count, max(debits) AS peak_count,
    max(spent)::DECIMAL(28, 2) AS peak_amount,
    first(transaction_timestamp ORDER BY spent DESC, transaction_timestamp) AS peak_amount_at
FROM windows
GROUP BY account_id
