-- Transaction dates, as delivered and read in any form.
-- uses: typed_transactions
SELECT
    line_no,
    r.transaction_date AS raw_transaction_date, t.transaction_date
FROM raw_transactions r
JOIN typed_transactions t USING (line_no)
