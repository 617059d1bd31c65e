-- What the default rules do with each raw transaction.
-- uses: checked_transactions
SELECT
    line_no,
    CASE
        WHEN list_contains(reasons, 'amount_cast_failed') THEN 'reject'
        WHEN len(reasons) > 0 THEN 'quarantine'
        WHEN copies > 1 THEN 'flag'
        WHEN len(issues) > 0 THEN 'correct'
        ELSE 'clean'
    END AS outcome,
    CASE
        WHEN outcome = 'reject' THEN 'EXCLUDED_CAST_FAILED'
        WHEN outcome = 'quarantine' AND place = 1 THEN 'QUARANTINED'
        WHEN copies > 1 THEN 'DEDUPLICATED_KEEP_FIRST'
        WHEN quoted THEN 'CAST_TO_DECIMAL'
        WHEN NOT iso THEN 'NORMALISED_DATE'
        WHEN raw_currency != 'ZAR' THEN 'NORMALISED_CURRENCY'
    END AS handling_action
FROM checked_transactions
