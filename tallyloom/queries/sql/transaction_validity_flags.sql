-- The last delivered copy of each transaction, with its validity flags.
-- uses: typed_transactions, account_customer_link
WITH latest AS (
    SELECT
        transaction_id, account_id, customer_id,
        if(iso, transaction_date, NULL) AS transaction_date,
        time_text AS transaction_time,
        if(iso, transaction_timestamp, NULL) AS transaction_timestamp,
        transaction_type, merchant_category, amount, currency_code AS currency, channel,
        province AS location_province, city AS location_city, latitude, longitude
    FROM typed_transactions
    LEFT JOIN account_customer_link USING (account_id)
    WHERE transaction_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY transaction_id)
)
SELECT
    *,
    true AS dq_valid_transaction_id,
    account_id IS NOT NULL AS dq_valid_account_id,
    transaction_date IS NOT NULL AS dq_valid_transaction_date,
    amount IS NOT NULL AS dq_valid_amount,
    currency IS NOT DISTINCT FROM 'ZAR' AS dq_valid_currency,
    dq_valid_account_id AND dq_valid_transaction_date AND dq_valid_amount AND dq_valid_currency
        AS dq_is_valid
FROM latest
