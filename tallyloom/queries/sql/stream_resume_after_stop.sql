-- The balances after half of the files, and both serving tables after all of them.
-- uses: stream_current_balances, stream_recent_transactions
WITH first_half AS (
    SELECT file_name
    FROM stream_events
    GROUP BY file_name
    QUALIFY row_number() OVER (ORDER BY file_name) <= count(*) OVER () // 2
), at_stop AS (
    SELECT account_id, coalesce(min(current_balance), 0) + sum(signed_amount) AS balance
    FROM applied_events
    JOIN first_half USING (file_name)
    JOIN silver_accounts USING (account_id)
    GROUP BY account_id
), recent AS (
    SELECT account_id, count(*) AS recent_rows, sum(amount)::DECIMAL(28, 2) AS recent_amount
    FROM stream_recent_transactions
    GROUP BY account_id
)
SELECT
    account_id, balance::DECIMAL(18, 2) AS balance_at_stop, current_balance,
    last_transaction_timestamp, recent_rows, recent_amount
FROM stream_current_balances
JOIN recent USING (account_id)
LEFT JOIN at_stop USING (account_id)
