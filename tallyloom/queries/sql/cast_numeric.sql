-- Amounts, as delivered and as money.
-- uses: typed_transactions
SELECT
    line_no,
    r.amount AS raw_amount, t.amount
FROM raw_transactions r
JOIN typed_transactions t USING (line_no)
