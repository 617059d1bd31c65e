-- The months of the fact, of which only the latest keeps its orphans.
-- uses: fact_with_unknown_member
WITH dated AS (
    SELECT
        *,
        date_trunc('month', transaction_date)::DATE AS month_start,
        month_start = max(month_start) FILTER (account_sk != -1) OVER () AS refreshed
    FROM fact_with_unknown_member
)
SELECT
    month_start, count(*) AS record_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(*) FILTER (account_sk = -1) AS orphan_count, refreshed
FROM dated
WHERE refreshed OR account_sk != -1
GROUP BY ALL
