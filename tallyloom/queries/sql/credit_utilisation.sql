-- Drawn against approved credit, by risk score and income band.
-- uses: silver_accounts
SELECT
    risk_score, income_band, count(*) AS account_count,
    sum(credit_limit)::DECIMAL(28, 2) AS total_limit,
    sum(greatest(-current_balance, 0))::DECIMAL(28, 2) AS total_drawn,
    total_drawn::DOUBLE / total_limit::DOUBLE AS utilisation,
    count(*) FILTER (-current_balance > credit_limit) AS over_limit_count
FROM silver_accounts
JOIN silver_customers ON customer_ref = customer_id
WHERE account_type = 'CREDIT' AND credit_limit > 0 AND current_balance IS NOT NULL
GROUP BY risk_score, income_band
