-- Each channel's share of the published transactions.
-- uses: silver_transactions
SELECT
    channel, count(*) AS record_count,
    ((20000 * count(*) + all_rows) // (2 * all_rows) * 0.01)::DECIMAL(5, 2) AS pct_of_total
FROM (SELECT *, count(*) OVER () AS all_rows FROM silver_transactions)
GROUP BY channel, all_rows
ORDER BY channel
