-- Fact rows outside their customer's province, by pair of provinces.
-- uses: gold_fact_transactions
SELECT
    c.province AS customer_province, f.province AS transaction_province,
    count(*) AS transaction_count, count(DISTINCT customer_sk) AS customer_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount, min(transaction_id) AS example_transaction_id
FROM gold_fact_transactions f
JOIN gold_dim_customers c USING (customer_sk)
WHERE f.province != c.province
GROUP BY ALL
