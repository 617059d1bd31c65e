-- What both serving tables hold after each file, from the events of that file and all before it.
-- uses: applied_events
WITH files AS (
    SELECT DISTINCT file_name FROM stream_events
), so_far AS (
    SELECT f.file_name, e.* EXCLUDE (file_name)
    FROM files f
    JOIN applied_events e ON e.file_name <= f.file_name
), served AS (
    SELECT
        file_name, 'current_balances' AS table_name, account_id,
        try_cast(coalesce(min(a.current_balance), 0) + sum(signed_amount) AS DECIMAL(18, 2)) AS money,
        max(transaction_timestamp) AS event_time
    FROM so_far
    JOIN silver_accounts a USING (account_id)
    GROUP BY file_name, account_id
    UNION ALL
    SELECT file_name, 'recent_transactions', account_id, amount, transaction_timestamp
    FROM so_far
    QUALIFY row_number() OVER (
        PARTITION BY file_name, account_id
        ORDER BY transaction_timestamp DESC, transaction_id DESC) <= 50
)
SELECT
    file_name, table_name,
    count(account_id) AS row_count,
    count(DISTINCT account_id) AS account_count,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS total_money,
    max(event_time) AS newest_event
FROM (SELECT file_name, unnest(['current_balances', 'recent_transactions']) AS table_name FROM files)
LEFT JOIN (FROM served WHERE money IS NOT NULL) USING (file_name, table_name)
GROUP BY ALL
