-- The 25 transactions of each type and flag with the least digests, beside their raw text.
-- uses: silver_transactions
SELECT
    s.transaction_id, s.transaction_type, dq_flag,
    (row_number() OVER (stratum ORDER BY sha256(s.transaction_id), s.transaction_id))::INT
        AS sample_no,
    count(*) OVER stratum AS stratum_size, s.transaction_date, s.amount,
    r.transaction_date AS raw_date, r.amount AS raw_amount, r.currency AS raw_currency
FROM silver_transactions s
JOIN raw_transactions r USING (line_no)
WINDOW stratum AS (PARTITION BY s.transaction_type, dq_flag)
QUALIFY sample_no <= 25
