-- Every distinct live event with the reason that refuses it, if any.
-- uses: typed_records, account_customer_link
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN incomplete THEN 'missing_required'
            WHEN amount IS NULL THEN 'amount_cast_failed'
            WHEN transaction_date IS NULL THEN 'unparseable_date'
            WHEN time_of_day IS NULL THEN 'unparseable_time'
            WHEN unlisted THEN 'out_of_domain'
            WHEN currency IS NULL THEN 'unknown_currency'
            WHEN customer_id IS NULL THEN 'orphaned_transactions'
        END AS fault
    FROM typed_records
    LEFT JOIN account_customer_link USING (account_id)
    WHERE feed = 'stream'
)
SELECT
    *,
    coalesce(fault, if(row_number() OVER (
        PARTITION BY transaction_id, fault ORDER BY file_name, transaction_timestamp, line_no
    ) > 1, 'duplicate_transactions', NULL)) AS reason
FROM judged
