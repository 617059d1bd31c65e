-- Accounts with transactions outside their stated life, or active but idle.
-- uses: silver_transactions
SELECT
    account_id, account_status, max(transaction_date) AS last_transaction_date,
    count(*) FILTER (transaction_date < open_date) AS before_opening,
    count(*) FILTER (transaction_date > last_activity_date) AS after_last_activity,
    coalesce(account_status = 'ACTIVE'
        AND coalesce(max(transaction_date), open_date) < DATE '2026-01-01' - 180, false)
        AS idle_but_active
FROM silver_accounts
LEFT JOIN silver_transactions USING (account_id)
GROUP BY account_id, account_status, open_date
HAVING before_opening > 0 OR after_last_activity > 0 OR idle_but_active
