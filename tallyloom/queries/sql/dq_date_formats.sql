-- The forms in which each date column is delivered.
-- uses: typed_customers, typed_accounts, typed_transactions
WITH dates (source_table, column_name, written, parsed) AS (
    SELECT 'customers', 'dob', dob_text, dob FROM typed_customers
    UNION ALL
    SELECT 'accounts', 'open_date', open_text, open_date FROM typed_accounts
    UNION ALL
    SELECT 'accounts', 'last_activity_date', last_activity_text, last_activity_date
    FROM typed_accounts
    UNION ALL
    SELECT 'transactions', 'transaction_date', date_text, transaction_date FROM typed_transactions
)
SELECT
    source_table, column_name,
    CASE
        WHEN written IS NULL THEN 'missing'
        WHEN parsed IS NULL THEN 'unreadable'
        WHEN written LIKE '____-__-__' THEN 'iso'
        WHEN written LIKE '__/__/____' THEN 'day_first'
        ELSE 'epoch'
    END AS date_form,
    count(*) AS records, min(parsed) AS first_date, max(parsed) AS last_date
FROM dates
GROUP BY ALL
