-- The monthly money of each customer who is not verified.
-- uses: silver_transactions
SELECT
    customer_id, date_trunc('month', transaction_date)::DATE AS month_start, kyc_status, risk_score,
    count(*) AS transaction_count,
    sum(if(transaction_type IN ('CREDIT', 'REVERSAL'), amount, 0))::DECIMAL(28, 2) AS money_in,
    sum(if(transaction_type IN ('DEBIT', 'FEE'), amount, 0))::DECIMAL(28, 2) AS money_out,
    sum(if(transaction_type = 'DEBIT' AND channel = 'ATM', amount, 0))::DECIMAL(28, 2) AS cash_out,
    max(amount) AS largest_amount
FROM silver_transactions
JOIN silver_customers USING (customer_id)
WHERE kyc_status IS DISTINCT FROM 'VERIFIED'
GROUP BY ALL
