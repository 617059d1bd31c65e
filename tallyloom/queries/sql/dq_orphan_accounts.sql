-- The accounts that transactions name but silver lacks.
-- uses: checked_transactions, typed_accounts
SELECT
    account_id,
    if(account_id IN (SELECT account_id FROM typed_accounts), 'owner_unknown', 'never_delivered')
        AS cause,
    count(*) AS transaction_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM checked_transactions
WHERE list_contains(issues, 'orphaned_transactions')
GROUP BY account_id
