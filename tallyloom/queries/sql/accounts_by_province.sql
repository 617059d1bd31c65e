-- The accounts in each of their owners' provinces.
-- uses: gold_dim_accounts, gold_dim_customers
SELECT province, count(*) AS account_count
FROM gold_dim_accounts
JOIN gold_dim_customers USING (customer_id)
GROUP BY ALL
ORDER BY ALL
