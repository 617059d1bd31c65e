-- The three largest debit categories of each segment and age band.
-- uses: silver_transactions, gold_dim_customers
SELECT
    segment, age_band,
    (row_number() OVER (peers ORDER BY sum(amount) DESC, merchant_category))::INT AS spend_rank,
    merchant_category, sum(amount)::DECIMAL(28, 2) AS total_amount,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER peers, 0)::DOUBLE AS spend_share
FROM silver_transactions
JOIN gold_dim_customers USING (customer_id)
WHERE transaction_type = 'DEBIT' AND merchant_category IS NOT NULL
GROUP BY segment, age_band, merchant_category
WINDOW peers AS (PARTITION BY segment, age_band)
QUALIFY spend_rank <= 3
