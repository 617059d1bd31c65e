-- Each account's latest 50 silver transactions.
-- uses: silver_transactions
SELECT
    account_id, transaction_id,
    (row_number() OVER (
        PARTITION BY account_id ORDER BY transaction_timestamp DESC, transaction_id DESC
    ))::INT AS recency_rank,
    transaction_timestamp, amount, transaction_type, channel
FROM silver_transactions
QUALIFY recency_rank <= 50
