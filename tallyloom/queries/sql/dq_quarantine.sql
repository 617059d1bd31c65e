-- Every raw row that silver excludes, with its reasons.
-- uses: checked_dimensions, checked_transactions
SELECT
    source_table, line_no, record_key, reason AS reasons,
    CASE
        WHEN reason LIKE 'null%' THEN 'EXCLUDED_NULL_PK'
        WHEN reason LIKE 'duplicate%' THEN 'DEDUPLICATED_KEEP_LATEST'
        ELSE 'QUARANTINED'
    END AS handling_action
FROM checked_dimensions
WHERE reason IS NOT NULL
UNION ALL
SELECT
    'transactions', line_no, transaction_id, array_to_string(reasons, ','),
    CASE
        WHEN place > 1 THEN 'DEDUPLICATED_KEEP_FIRST'
        WHEN list_contains(reasons, 'amount_cast_failed') THEN 'EXCLUDED_CAST_FAILED'
        ELSE 'QUARANTINED'
    END
FROM checked_transactions
WHERE len(reasons) > 0
