-- Every raw transaction with all its issues, those that exclude it, and the flag it would carry.
-- uses: typed_transactions, account_customer_link
SELECT
    *,
    if(place > 1, ['duplicate_transactions'], list_sort(list_filter([
        if(copies > 1, 'duplicate_survivor', NULL),
        if(incomplete OR channel IS NULL, 'missing_required', NULL),
        if(amount_text IS NOT NULL AND amount IS NULL, 'amount_cast_failed', NULL),
        if(date_text IS NOT NULL AND transaction_date IS NULL, 'unparseable_date', NULL),
        if(time_text IS NOT NULL AND time_of_day IS NULL, 'unparseable_time', NULL),
        if(quoted AND amount IS NOT NULL, 'amount_type_mismatch', NULL),
        if(NOT iso AND transaction_date IS NOT NULL, 'date_format_inconsistency', NULL),
        if(unlisted, 'out_of_domain', NULL),
        if(currency_code IS NOT NULL AND currency IS NULL, 'unknown_currency', NULL),
        if(currency != raw_currency, 'currency_variants', NULL),
        if(account_id IS NOT NULL AND customer_id IS NULL, 'orphaned_transactions', NULL)
    ], lambda issue: issue IS NOT NULL))) AS issues,
    list_filter(issues, lambda issue: issue NOT IN (
        'duplicate_survivor', 'amount_type_mismatch', 'date_format_inconsistency',
        'currency_variants')) AS reasons,
    CASE
        WHEN copies > 1 THEN 'DUPLICATE_DEDUPED'
        WHEN quoted THEN 'TYPE_MISMATCH'
        WHEN NOT iso THEN 'DATE_FORMAT'
        WHEN raw_currency != 'ZAR' THEN 'CURRENCY_VARIANT'
    END AS dq_flag
FROM typed_transactions
LEFT JOIN account_customer_link USING (account_id)
