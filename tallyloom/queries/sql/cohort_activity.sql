-- How many of each opening quarter's accounts transact in each quarter since.
-- uses: silver_transactions
WITH members AS (
    SELECT
        account_id, date_trunc('quarter', open_date)::DATE AS cohort_start,
        count(*) OVER (PARTITION BY cohort_start) AS cohort_accounts
    FROM silver_accounts
)
SELECT
    cohort_start,
    (4 * (year(transaction_date) - year(cohort_start))
        + quarter(transaction_date) - quarter(cohort_start))::INT AS quarters_since,
    cohort_accounts, count(DISTINCT account_id) AS active_accounts,
    active_accounts / cohort_accounts AS active_share
FROM silver_transactions
JOIN members USING (account_id)
WHERE transaction_date >= cohort_start
GROUP BY cohort_start, quarters_since, cohort_accounts
