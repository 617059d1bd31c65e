-- The code of each raw transaction under the default rules.
-- uses: checked_transactions
SELECT
    line_no,
    CASE
        WHEN list_contains(issues, 'missing_required') THEN 'NULL_REQUIRED'
        WHEN list_contains(issues, 'orphaned_transactions') THEN 'ORPHANED_ACCOUNT'
        WHEN copies > 1 THEN 'DUPLICATE_DEDUPED'
        WHEN quoted OR unlisted OR amount IS NULL OR time_of_day IS NULL THEN 'TYPE_MISMATCH'
        WHEN NOT iso OR transaction_date IS NULL THEN 'DATE_FORMAT'
        WHEN raw_currency != 'ZAR' THEN 'CURRENCY_VARIANT'
    END AS dq_flag,
    len(reasons) > 0 AS excluded
FROM checked_transactions
