-- Every delivered spelling of the currency.
-- uses: typed_transactions
SELECT
    raw_currency, currency,
    CASE
        WHEN raw_currency = 'ZAR' THEN 'standard'
        WHEN currency = 'ZAR' THEN 'variant'
        WHEN currency_code IS NULL THEN 'missing'
        ELSE 'unknown'
    END AS verdict,
    count(*) AS records, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM typed_transactions
GROUP BY ALL
