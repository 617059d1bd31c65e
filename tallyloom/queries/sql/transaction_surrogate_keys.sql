-- Each transaction id with its dense number and its hash.
SELECT
    transaction_id,
    row_number() OVER (ORDER BY transaction_id) AS sequence_key,
    ('0x' || sha256(transaction_id)[:15])::BIGINT AS hash_key,
    count(*) OVER (PARTITION BY hash_key) > 1 AS hash_collides
FROM (SELECT DISTINCT trim(transaction_id, ' ') AS transaction_id FROM raw_transactions)
WHERE transaction_id != ''
