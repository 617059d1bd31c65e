-- Each issue of each source: rows affected, their handling, and rows loaded.
-- uses: checked_dimensions, checked_transactions
WITH checked AS (
    SELECT
        source_table, copies, reason IS NULL AS loaded,
        [reason, if(other_date_form, 'date_format_inconsistency', NULL)] AS issues
    FROM checked_dimensions
    UNION ALL
    SELECT 'transactions', copies, len(reasons) = 0, issues FROM checked_transactions
), sources AS (
    SELECT source_table, count(*) AS raw_rows, count(*) FILTER (loaded AND copies > 1) AS survivors
    FROM checked
    GROUP BY ALL
), found AS (
    SELECT source_table, issue_type, count(*) AS affected, count(*) FILTER (loaded) AS kept
    FROM (SELECT *, unnest(issues) AS issue_type FROM checked)
    WHERE issue_type != 'duplicate_survivor'
    GROUP BY ALL
)
SELECT
    source_table, issue_type, affected AS records_affected,
    ((20000 * affected + raw_rows) // (2 * raw_rows) * 0.01)::DECIMAL(5, 2) AS percentage_of_total,
    CASE
        WHEN issue_type = 'amount_type_mismatch' THEN 'CAST_TO_DECIMAL'
        WHEN issue_type = 'date_format_inconsistency' THEN 'NORMALISED_DATE'
        WHEN issue_type = 'currency_variants' THEN 'NORMALISED_CURRENCY'
        WHEN issue_type = 'amount_cast_failed' THEN 'EXCLUDED_CAST_FAILED'
        WHEN issue_type = 'duplicate_transactions' THEN 'DEDUPLICATED_KEEP_FIRST'
        WHEN issue_type LIKE 'duplicate%' THEN 'DEDUPLICATED_KEEP_LATEST'
        WHEN issue_type LIKE 'null%' THEN 'EXCLUDED_NULL_PK'
        ELSE 'QUARANTINED'
    END AS handling_action,
    if(issue_type LIKE 'duplicate%', survivors, kept) AS records_in_output
FROM found
JOIN sources USING (source_table)
