-- A statement for every month between an account's first and last transaction.
-- uses: silver_transactions
WITH dated AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM silver_transactions
), months AS (
    SELECT
        account_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM dated
    GROUP BY account_id
), flows AS (
    SELECT
        account_id, month_start, count(transaction_id) AS transaction_count,
        coalesce(sum(amount) FILTER (transaction_type IN ('CREDIT', 'REVERSAL')), 0) AS paid_in,
        coalesce(sum(amount) FILTER (transaction_type = 'DEBIT'), 0) AS debited,
        coalesce(sum(amount) FILTER (transaction_type = 'FEE'), 0) AS charged,
        paid_in - debited - charged AS net
    FROM months
    LEFT JOIN dated USING (account_id, month_start)
    GROUP BY account_id, month_start
)
SELECT
    account_id, month_start, transaction_count,
    (coalesce(current_balance, 0) - sum(net) OVER (
        PARTITION BY account_id ORDER BY month_start DESC))::DECIMAL(28, 2) AS opening_balance,
    paid_in::DECIMAL(28, 2) AS money_in,
    debited::DECIMAL(28, 2) AS debits,
    charged::DECIMAL(28, 2) AS fees,
    (opening_balance + net)::DECIMAL(28, 2) AS closing_balance
FROM flows
JOIN silver_accounts USING (account_id)
