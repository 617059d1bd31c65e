-- Each touched account's balance after all its accepted events, if it fits the published column.
-- uses: applied_events
FROM (
    SELECT
        account_id,
        try_cast(coalesce(min(a.current_balance), 0) + sum(signed_amount) AS DECIMAL(18, 2))
            AS current_balance,
        max(transaction_timestamp) AS last_transaction_timestamp
    FROM applied_events
    JOIN silver_accounts a USING (account_id)
    GROUP BY account_id
)
WHERE current_balance IS NOT NULL
