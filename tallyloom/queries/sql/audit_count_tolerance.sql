-- The validation counts against the documented distributions.
-- uses: volume_by_type, accounts_by_province, unlinked_accounts
WITH actual (check_name, group_name, found) AS (
    SELECT 'volume_by_type', transaction_type, record_count FROM volume_by_type
    UNION ALL
    SELECT 'accounts_by_province', province, account_count FROM accounts_by_province
    UNION ALL
    SELECT 'unlinked_accounts', stage, u.unlinked_accounts FROM unlinked_accounts u
    WHERE stage = 'gold'
), expected (check_name, group_name, share, tolerance) AS (
    VALUES
        ('volume_by_type', 'DEBIT', 0.55, 0.02),
        ('volume_by_type', 'CREDIT', 0.30, 0.02),
        ('volume_by_type', 'FEE', 0.10, 0.02),
        ('volume_by_type', 'REVERSAL', 0.05, 0.02),
        ('accounts_by_province', 'Gauteng', 0.30, 0.05),
        ('accounts_by_province', 'Western Cape', 0.18, 0.05),
        ('accounts_by_province', 'KwaZulu-Natal', 0.15, 0.05),
        ('accounts_by_province', 'Eastern Cape', 0.10, 0.05),
        ('accounts_by_province', 'Limpopo', 0.08, 0.05),
        ('accounts_by_province', 'Mpumalanga', 0.06, 0.05),
        ('accounts_by_province', 'North West', 0.05, 0.05),
        ('accounts_by_province', 'Free State', 0.05, 0.05),
        ('accounts_by_province', 'Northern Cape', 0.03, 0.05),
        ('unlinked_accounts', 'gold', 0.00, 0.00)
), compared AS (
    SELECT *, coalesce((sum(found) OVER (PARTITION BY check_name))::BIGINT * share, 0) AS due
    FROM actual
    FULL JOIN expected USING (check_name, group_name)
)
SELECT
    check_name, group_name, coalesce(found, 0) AS actual_count,
    due::DECIMAL(28, 2) AS expected_count,
    coalesce(abs(found - due) <= tolerance * due, false) AS passed
FROM compared
