-- The share of each flag in the fact, by month and channel.
-- uses: gold_fact_transactions
WITH dated AS (
    SELECT
        *, date_trunc('month', transaction_date)::DATE AS month_start,
        count(*) OVER (PARTITION BY month_start, channel) AS peers
    FROM gold_fact_transactions
)
SELECT
    month_start, channel, dq_flag, count(*) AS record_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    ((20000 * count(*) + peers) // (2 * peers) * 0.01)::DECIMAL(5, 2) AS pct_of_group
FROM dated
GROUP BY month_start, channel, dq_flag, peers
