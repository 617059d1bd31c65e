-- One line per customer.
-- uses: gold_dim_customers, silver_transactions
WITH holdings AS (
    SELECT customer_ref AS customer_id, count(*) AS accounts, sum(current_balance) AS balance
    FROM silver_accounts
    GROUP BY ALL
), activity AS (
    SELECT
        customer_id, count(*) AS transactions, max(transaction_date) AS last_transaction_date,
        sum(amount) FILTER (transaction_type IN ('CREDIT', 'REVERSAL')) AS paid_in,
        sum(amount) FILTER (transaction_type IN ('DEBIT', 'FEE')) AS paid_out
    FROM silver_transactions
    GROUP BY ALL
), favourites AS (
    SELECT customer_id, channel AS main_channel
    FROM silver_transactions
    GROUP BY customer_id, channel
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel) = 1
)
SELECT
    customer_id, segment, age_band,
    coalesce(accounts, 0) AS account_count,
    coalesce(balance, 0)::DECIMAL(28, 2) AS total_balance,
    coalesce(transactions, 0) AS transaction_count,
    coalesce(paid_in, 0)::DECIMAL(28, 2) AS money_in,
    coalesce(paid_out, 0)::DECIMAL(28, 2) AS money_out,
    last_transaction_date, (DATE '2026-01-01' - last_transaction_date)::INT AS idle_days,
    main_channel
FROM gold_dim_customers
LEFT JOIN holdings USING (customer_id)
LEFT JOIN activity USING (customer_id)
LEFT JOIN favourites USING (customer_id)
