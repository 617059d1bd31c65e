-- Debits by month, customer's province and category, with subtotals.
-- uses: silver_transactions
WITH debits AS (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month_start, c.province, merchant_category,
        customer_id, amount
    FROM silver_transactions
    JOIN silver_customers c USING (customer_id)
    WHERE transaction_type = 'DEBIT'
)
SELECT
    (3 - grouping(month_start) - grouping(province) - grouping(merchant_category))::INT AS depth,
    month_start, province, merchant_category, count(*) AS transaction_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount, count(DISTINCT customer_id) AS customer_count
FROM debits
GROUP BY ROLLUP (month_start, province, merchant_category)
HAVING count(*) > 0
