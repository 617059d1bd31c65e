-- Each repeated transaction id and how its copies differ.
-- uses: typed_transactions
SELECT
    transaction_id, copies,
    min(line_no) FILTER (place = 1) AS kept_line_no,
    min(transaction_timestamp) FILTER (place = 1) AS kept_timestamp,
    date_diff('second', min(transaction_timestamp), max(transaction_timestamp)) AS spread_seconds,
    count(DISTINCT (account_id, transaction_type, amount)) > 1 AS conflicting
FROM typed_transactions
WHERE copies > 1
GROUP BY ALL
