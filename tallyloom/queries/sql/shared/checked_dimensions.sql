-- Every raw customer and account row with the reason that excludes it, if any.
-- uses: typed_customers, typed_accounts, silver_customers
SELECT
    'customers' AS source_table, line_no, customer_id AS record_key, copies,
    CASE
        WHEN customer_id IS NULL THEN 'null_customer_id'
        WHEN place > 1 THEN 'duplicate_customers'
    END AS reason,
    customer_id IS NOT NULL AND place = 1
        AND dob IS NOT NULL AND dob_text NOT LIKE '____-__-__' AS other_date_form,
    0 AS money
FROM typed_customers
UNION ALL
SELECT
    'accounts', line_no, account_id, copies,
    CASE
        WHEN account_id IS NULL THEN 'null_account_id'
        WHEN place > 1 THEN 'duplicate_accounts'
        WHEN customer_id IS NULL THEN 'unlinked_accounts'
    END,
    account_id IS NOT NULL AND place = 1 AND (
        open_date IS NOT NULL AND open_text NOT LIKE '____-__-__'
        OR last_activity_date IS NOT NULL AND last_activity_text NOT LIKE '____-__-__'),
    current_balance
FROM typed_accounts
LEFT JOIN silver_customers ON customer_ref = customer_id
