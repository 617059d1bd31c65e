-- The first valid copy of each live event.
-- uses: applied_events
SELECT
    transaction_id, account_id, transaction_timestamp, transaction_type, amount, channel,
    CASE
        WHEN quoted THEN 'TYPE_MISMATCH'
        WHEN NOT iso THEN 'DATE_FORMAT'
        WHEN raw_currency != 'ZAR' THEN 'CURRENCY_VARIANT'
    END AS dq_flag,
    file_name, line_no
FROM applied_events
