-- The newest state of each account, and how it differs from the full extract.
-- uses: silver_accounts, usable_updates
WITH newest AS (
    SELECT
        account_id, customer_ref, account_type, account_status, open_date, product_tier,
        mobile_number, digital_channel, credit_limit, current_balance, last_activity_date,
        extract_date
    FROM (FROM silver_accounts UNION ALL BY NAME FROM usable_updates)
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY extract_date DESC NULLS LAST, line_no DESC) = 1
), unchanged AS (
    SELECT * EXCLUDE (extract_date) FROM newest INTERSECT SELECT * FROM silver_accounts
)
SELECT
    *,
    CASE
        WHEN account_id IN (SELECT account_id FROM unchanged) THEN 'unchanged'
        WHEN account_id IN (SELECT account_id FROM silver_accounts) THEN 'updated'
        ELSE 'inserted'
    END AS change_kind
FROM newest
