-- Each account's latest 50 accepted events.
-- uses: applied_events
SELECT account_id, transaction_id, transaction_timestamp, amount, transaction_type, channel
FROM applied_events
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY transaction_timestamp DESC, transaction_id DESC) <= 50
