-- The silver transactions, plus the accepted events that they lack.
-- uses: silver_transactions, applied_events
SELECT
    b.transaction_id, b.account_id, b.customer_id, b.transaction_timestamp, b.transaction_type,
    b.amount, b.channel,
    if(e.transaction_id IS NULL, 'batch', 'both') AS origin,
    coalesce(b.account_id != e.account_id OR b.transaction_timestamp != e.transaction_timestamp
        OR b.transaction_type != e.transaction_type OR b.amount != e.amount, false) AS disagrees
FROM silver_transactions b
LEFT JOIN applied_events e ON b.transaction_id = e.transaction_id
UNION ALL
SELECT
    transaction_id, account_id, customer_id, transaction_timestamp, transaction_type, amount,
    channel, 'stream', false
FROM applied_events
ANTI JOIN silver_transactions USING (transaction_id)
