-- Accounts without a known customer, as delivered and in gold.
-- uses: typed_accounts, gold_dim_accounts, gold_dim_customers
SELECT
    'delivered' AS stage, count(*) AS account_count,
    count(*) - count(customer_sk) AS unlinked_accounts
FROM typed_accounts
LEFT JOIN gold_dim_customers ON customer_ref = customer_id
WHERE account_id IS NOT NULL AND place = 1
UNION ALL
SELECT 'gold', count(*), count(*) - count(customer_sk)
FROM gold_dim_accounts
LEFT JOIN gold_dim_customers USING (customer_id)
