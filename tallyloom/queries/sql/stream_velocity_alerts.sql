-- The ten-minute windows in which an account has many or large debits.
-- uses: applied_events
WITH windowed AS (
    SELECT account_id, amount, unnest([slot, slot - INTERVAL 5 MINUTES]) AS window_start
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, transaction_timestamp) slot FROM applied_events)
    WHERE transaction_type = 'DEBIT'
)
SELECT
    account_id, window_start, count(*) AS debit_count, sum(amount)::DECIMAL(28, 2) AS debit_amount
FROM windowed
GROUP BY ALL
HAVING debit_count >= 10 OR debit_amount >= 25000
