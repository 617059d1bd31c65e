-- Each record of the transaction files, flat, with broken lines marked.
-- uses: parsed_transactions as raw_transactions, typed_transactions
SELECT
    l.line_no, p.line_no IS NULL AS malformed,
    p.transaction_id, p.account_id, p.transaction_date, p.transaction_time, p.transaction_type,
    p.merchant_category, p.merchant_subcategory, t.amount, t.quoted AS amount_quoted, p.currency,
    p.channel, unnest(p.location), unnest(p.metadata)
FROM transaction_lines l
LEFT JOIN raw_transactions p ON l.line_no = p.line_no
LEFT JOIN typed_transactions t ON l.line_no = t.line_no
WHERE trim(line, ' ') != ''
