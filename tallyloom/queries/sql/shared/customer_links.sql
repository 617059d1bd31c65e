-- Each pair of customers who share a device or a mobile number, in both directions.
-- uses: silver_accounts, silver_transactions
WITH uses AS (
    SELECT customer_id, 'device' AS kind, device_id AS identifier FROM silver_transactions
    UNION
    SELECT customer_ref, 'mobile', mobile_number FROM silver_accounts
)
SELECT DISTINCT a.customer_id, b.customer_id AS other_id
FROM uses a
JOIN uses b USING (kind, identifier)
WHERE a.customer_id != b.customer_id
