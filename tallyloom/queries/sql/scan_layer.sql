-- The volume of each customer segment and account type.
-- uses: silver_transactions
SELECT segment, account_type, count(*) AS record_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM silver_transactions
JOIN silver_accounts USING (account_id)
JOIN silver_customers USING (customer_id)
GROUP BY ALL
