-- The accepted events that take a balance below its floor.
-- uses: applied_events
WITH applied AS (
    SELECT
        transaction_id, account_id, transaction_timestamp, signed_amount,
        coalesce(if(account_type = 'CREDIT', -credit_limit, NULL), 0) AS lowest,
        coalesce(current_balance, 0) + sum(signed_amount) OVER (
            PARTITION BY account_id ORDER BY file_name, transaction_timestamp, line_no) AS balance
    FROM applied_events
    JOIN silver_accounts USING (account_id)
)
SELECT
    transaction_id, account_id, transaction_timestamp, lowest::DECIMAL(18, 2) AS balance_floor,
    (balance - signed_amount)::DECIMAL(28, 2) AS balance_before,
    balance::DECIMAL(28, 2) AS balance_after
FROM applied
WHERE balance - signed_amount >= lowest AND balance < lowest
