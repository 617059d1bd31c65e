-- Each account's accepted events, divided at pauses of more than five minutes.
-- uses: applied_events
WITH spaced AS (
    SELECT *, transaction_timestamp - lag(transaction_timestamp) OVER (
        PARTITION BY account_id ORDER BY transaction_timestamp) AS pause
    FROM applied_events
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECONDS) OVER (
        PARTITION BY account_id ORDER BY transaction_timestamp) AS session_no
    FROM spaced
)
SELECT
    account_id, min(transaction_timestamp) AS session_start,
    max(transaction_timestamp) AS session_end, count(*) AS event_count,
    sum(signed_amount)::DECIMAL(28, 2) AS net_amount
FROM numbered
GROUP BY account_id, session_no
