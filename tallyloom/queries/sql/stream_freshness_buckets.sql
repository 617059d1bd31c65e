-- Events and serving rows by how long after the event they arrived.
-- uses: stream_recent_transactions
WITH timed (subject, happened, written) AS (
    SELECT 'events', transaction_timestamp, arrived_at FROM applied_events
    UNION ALL
    SELECT 'recent_transactions', transaction_timestamp, arrived_at
    FROM applied_events
    SEMI JOIN stream_recent_transactions USING (transaction_id)
    UNION ALL
    SELECT 'current_balances', max(transaction_timestamp), max(arrived_at)
    FROM applied_events
    GROUP BY account_id
), graded AS (
    SELECT
        subject,
        floor((epoch_us(written) - epoch_us(happened)) / 1000000)::BIGINT AS latency,
        if(latency <= 300, 'up_to_300', if(latency <= 600, 'up_to_600', 'over_600')) AS bucket
    FROM timed
), buckets AS (
    SELECT subject, unnest(['up_to_300', 'up_to_600', 'over_600']) AS bucket
    FROM (SELECT unnest(['events', 'recent_transactions', 'current_balances']) AS subject)
)
SELECT subject, bucket, count(latency) AS row_count, max(latency) AS max_latency_seconds
FROM buckets
LEFT JOIN graded USING (subject, bucket)
GROUP BY ALL
