-- Accepted events per five minutes, channel and type.
-- uses: applied_events
SELECT
    time_bucket(INTERVAL 5 MINUTES, transaction_timestamp) AS window_start, channel,
    transaction_type, count(*) AS event_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    max(amount) AS largest_amount
FROM applied_events
GROUP BY ALL
