-- The keys of the dimension, continued for the accounts that the daily extracts add.
-- uses: gold_dim_accounts, usable_updates
SELECT account_id, account_sk, NULL::DATE AS added_on FROM gold_dim_accounts
UNION ALL
SELECT
    account_id,
    (SELECT count(*) FROM gold_dim_accounts)
        + row_number() OVER (ORDER BY min(extract_date), account_id),
    min(extract_date)
FROM usable_updates
ANTI JOIN gold_dim_accounts USING (account_id)
GROUP BY account_id
