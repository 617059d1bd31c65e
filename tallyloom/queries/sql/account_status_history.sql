-- Dated versions of each account's status and tier.
-- uses: silver_accounts, usable_updates
WITH observed AS (
    SELECT account_id, account_status, product_tier, extract_date
    FROM (
        SELECT *, DATE '2026-01-01' AS extract_date FROM silver_accounts
        UNION ALL BY NAME
        FROM usable_updates
    )
    QUALIFY row_number() OVER (
        PARTITION BY account_id, extract_date ORDER BY line_no DESC NULLS LAST) = 1
), changes AS (
    FROM observed
    WINDOW by_date AS (PARTITION BY account_id ORDER BY extract_date)
    QUALIFY row_number() OVER by_date = 1
        OR lag(account_status) OVER by_date IS DISTINCT FROM account_status
        OR lag(product_tier) OVER by_date IS DISTINCT FROM product_tier
)
SELECT
    account_id, (row_number() OVER in_order)::INT AS version_no, account_status, product_tier,
    extract_date AS valid_from, lead(extract_date) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY account_id ORDER BY extract_date)
