-- What violates the published schema of each gold table.
-- uses: gold_fact_transactions
WITH findings (table_name, finding) AS (
    SELECT 'dim_customers', unnest([
        ('*', 'non_empty', (count(*) = 0)::BIGINT),
        ('customer_sk', 'not_null', count(*) - count(customer_sk)),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('gender', 'not_null', count(*) - count(gender)),
        ('province', 'not_null', count(*) - count(province)),
        ('income_band', 'not_null', count(*) - count(income_band)),
        ('segment', 'not_null', count(*) - count(segment)),
        ('risk_score', 'not_null', count(*) - count(risk_score)),
        ('kyc_status', 'not_null', count(*) - count(kyc_status)),
        ('age_band', 'not_null', count(*) - count(age_band)),
        ('gender', 'domain',
            count(*) FILTER (gender NOT IN ('M', 'F', 'NB', 'UNKNOWN'))),
        ('kyc_status', 'domain',
            count(*) FILTER (kyc_status NOT IN ('VERIFIED', 'PENDING', 'FAILED'))),
        ('risk_score', 'domain',
            count(*) FILTER (risk_score NOT BETWEEN 1 AND 10)),
        ('province', 'domain',
            count(*) FILTER (province NOT IN (
                'Eastern Cape', 'Free State', 'Gauteng', 'KwaZulu-Natal', 'Limpopo', 'Mpumalanga',
                'North West', 'Northern Cape', 'Western Cape')))
    ])
    FROM gold_dim_customers
    UNION ALL
    SELECT 'dim_accounts', unnest([
        ('*', 'non_empty', (count(*) = 0)::BIGINT),
        ('account_sk', 'not_null', count(*) - count(account_sk)),
        ('account_id', 'not_null', count(*) - count(account_id)),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('account_type', 'not_null', count(*) - count(account_type)),
        ('account_status', 'not_null', count(*) - count(account_status)),
        ('open_date', 'not_null', count(*) - count(open_date)),
        ('product_tier', 'not_null', count(*) - count(product_tier)),
        ('digital_channel', 'not_null', count(*) - count(digital_channel)),
        ('current_balance', 'not_null', count(*) - count(current_balance)),
        ('account_type', 'domain',
            count(*) FILTER (account_type NOT IN ('SAVINGS', 'TRANSACTIONAL', 'CREDIT'))),
        ('account_status', 'domain',
            count(*) FILTER (account_status NOT IN ('ACTIVE', 'DORMANT', 'CLOSED', 'SUSPENDED'))),
        ('product_tier', 'domain',
            count(*) FILTER (product_tier NOT IN ('BASIC', 'STANDARD', 'PREMIUM')))
    ])
    FROM gold_dim_accounts
    UNION ALL
    SELECT 'fact_transactions', unnest([
        ('*', 'non_empty', (count(*) = 0)::BIGINT),
        ('transaction_sk', 'not_null', count(*) - count(transaction_sk)),
        ('transaction_id', 'not_null', count(*) - count(transaction_id)),
        ('account_sk', 'not_null', count(*) - count(account_sk)),
        ('customer_sk', 'not_null', count(*) - count(customer_sk)),
        ('transaction_date', 'not_null', count(*) - count(transaction_date)),
        ('transaction_timestamp', 'not_null', count(*) - count(transaction_timestamp)),
        ('transaction_type', 'not_null', count(*) - count(transaction_type)),
        ('amount', 'not_null', count(*) - count(amount)),
        ('currency', 'not_null', count(*) - count(currency)),
        ('channel', 'not_null', count(*) - count(channel)),
        ('ingestion_timestamp', 'not_null', count(*) - count(ingestion_timestamp)),
        ('transaction_type', 'domain',
            count(*) FILTER (transaction_type NOT IN ('DEBIT', 'CREDIT', 'FEE', 'REVERSAL'))),
        ('channel', 'domain',
            count(*) FILTER (channel NOT IN ('POS', 'APP', 'ATM', 'EFT', 'USSD', 'INTERNAL'))),
        ('currency', 'domain',
            count(*) FILTER (currency != 'ZAR')),
        ('dq_flag', 'domain',
            count(*) FILTER (dq_flag NOT IN (
                'NULL_REQUIRED', 'ORPHANED_ACCOUNT', 'DUPLICATE_DEDUPED', 'TYPE_MISMATCH',
                'DATE_FORMAT', 'CURRENCY_VARIANT')))
    ])
    FROM gold_fact_transactions
)
SELECT
    table_name, finding[1] AS column_name, finding[2] AS check_name, finding[3] AS violations,
    violations = 0 AS passed
FROM findings
