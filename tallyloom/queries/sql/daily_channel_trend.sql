-- Daily volume per channel, against the past week.
-- uses: silver_transactions
WITH daily AS (
    SELECT
        transaction_date, channel, count(*) AS transaction_count,
        count(DISTINCT account_id) AS account_count, sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM silver_transactions
    GROUP BY ALL
)
SELECT
    *,
    (SELECT sum(total_amount) FROM daily other WHERE other.channel = daily.channel
        AND daily.transaction_date - other.transaction_date BETWEEN 0 AND 6
    )::DECIMAL(28, 2) AS amount_7d,
    transaction_count - coalesce((
        SELECT transaction_count FROM daily other
        WHERE other.channel = daily.channel AND other.transaction_date = daily.transaction_date - 7
    ), 0) AS count_change_7d
FROM daily
