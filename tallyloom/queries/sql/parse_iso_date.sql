-- Transaction dates, as delivered and read only as yyyy-MM-dd.
-- uses: typed_transactions
SELECT
    line_no,
    r.transaction_date AS raw_transaction_date,
    if(iso, t.transaction_date, NULL) AS transaction_date
FROM raw_transactions r
JOIN typed_transactions t USING (line_no)
