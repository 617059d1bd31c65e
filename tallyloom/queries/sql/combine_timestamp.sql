-- Delivered dates and times, and the moments that they give.
-- uses: typed_transactions
SELECT
    line_no,
    r.transaction_date AS raw_transaction_date,
    r.transaction_time AS raw_transaction_time,
    transaction_timestamp
FROM raw_transactions r
JOIN typed_transactions t USING (line_no)
