-- Every raw transaction, typed, with its place among the copies of its id.
-- uses: typed_records
SELECT
    *,
    if(transaction_id IS NULL, 1, row_number() OVER (
        PARTITION BY transaction_id ORDER BY transaction_timestamp NULLS LAST, line_no)) AS place,
    if(transaction_id IS NULL, 1, count(*) OVER (PARTITION BY transaction_id)) AS copies
FROM typed_records
WHERE feed = 'batch'
