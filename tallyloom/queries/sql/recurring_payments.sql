-- Runs of three or more months in which an account has the same type and amount.
-- uses: silver_transactions
WITH dated AS (
    SELECT
        *, date_trunc('month', transaction_date)::DATE AS month_start,
        year(transaction_date) * 12 + month(transaction_date) - dense_rank() OVER (
            PARTITION BY account_id, transaction_type, amount ORDER BY month_start) AS run
    FROM silver_transactions
)
SELECT
    account_id, transaction_type, amount, min(month_start) AS first_month,
    max(month_start) AS last_month, count(DISTINCT month_start)::INT AS month_count,
    count(*) AS payment_count
FROM dated
GROUP BY account_id, transaction_type, amount, run
HAVING month_count >= 3
