-- The count, amount and share of each transaction type in the fact.
-- uses: gold_fact_transactions
SELECT
    transaction_type, count(*) AS record_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    ((20000 * count(*) + all_rows) // (2 * all_rows) * 0.01)::DECIMAL(5, 2) AS pct_of_total
FROM (SELECT *, count(*) OVER () AS all_rows FROM gold_fact_transactions)
GROUP BY transaction_type, all_rows
ORDER BY transaction_type
