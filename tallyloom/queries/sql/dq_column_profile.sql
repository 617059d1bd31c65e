-- Missing values, padding, cardinality and length of every delivered text field.
WITH cells (source_table, line_no, column_name, written) AS (
    SELECT 'customers', line_no, unnest([
        'customer_id', 'id_number', 'first_name', 'last_name', 'dob', 'gender', 'province',
        'income_band', 'segment', 'risk_score', 'kyc_status', 'product_flags'
    ]), unnest([
        customer_id, id_number, first_name, last_name, dob, gender, province, income_band,
        segment, risk_score, kyc_status, product_flags
    ])
    FROM (FROM raw_customers UNION ALL BY NAME SELECT NULL AS line_no)
    UNION ALL
    SELECT 'accounts', line_no, unnest([
        'account_id', 'customer_ref', 'account_type', 'account_status', 'open_date',
        'product_tier', 'mobile_number', 'digital_channel', 'credit_limit', 'current_balance',
        'last_activity_date'
    ]), unnest([
        account_id, customer_ref, account_type, account_status, open_date, product_tier,
        mobile_number, digital_channel, credit_limit, current_balance, last_activity_date
    ])
    FROM (FROM raw_accounts UNION ALL BY NAME SELECT NULL AS line_no)
    UNION ALL
    SELECT 'transactions', line_no, unnest([
        'transaction_id', 'account_id', 'transaction_date', 'transaction_time',
        'transaction_type', 'merchant_category', 'merchant_subcategory', 'amount', 'currency',
        'channel', 'location.province', 'location.city', 'location.coordinates',
        'metadata.device_id', 'metadata.session_id'
    ]), unnest([
        transaction_id, account_id, transaction_date, transaction_time, transaction_type,
        merchant_category, merchant_subcategory, amount, currency, channel, location.province,
        location.city, location.coordinates, metadata.device_id, metadata.session_id
    ])
    FROM (FROM raw_transactions UNION ALL BY NAME SELECT NULL AS line_no)
)
SELECT
    source_table, column_name, count(line_no) AS row_count,
    count(line_no) - count(cleaned) AS missing_count,
    count(*) FILTER (cleaned != written) AS padded_count,
    count(DISTINCT cleaned) AS distinct_count, max(length(written))::INT AS max_length
FROM (SELECT *, nullif(trim(written, ' '), '') AS cleaned FROM cells)
GROUP BY ALL
