-- Each retry with the latest equal transaction in the five minutes before.
-- uses: silver_transactions
SELECT
    r.transaction_id AS retry_id, o.transaction_id AS original_id, account_id, transaction_type,
    amount, date_diff('second', o.transaction_timestamp, r.transaction_timestamp) AS gap_seconds
FROM silver_transactions r
JOIN silver_transactions o USING (account_id, transaction_type, amount)
WHERE r.retry_flag AND gap_seconds BETWEEN 1 AND 300
QUALIFY row_number() OVER (PARTITION BY retry_id ORDER BY gap_seconds, original_id DESC) = 1
