-- The customers, numbered by id, with an age band instead of personal fields.
-- uses: silver_customers
SELECT
    row_number() OVER (ORDER BY customer_id) AS customer_sk,
    customer_id, gender, province, income_band, segment, risk_score, kyc_status,
    CASE
        WHEN age >= 65 THEN '65+'
        WHEN age >= 56 THEN '56-65'
        WHEN age >= 46 THEN '46-55'
        WHEN age >= 36 THEN '36-45'
        WHEN age >= 26 THEN '26-35'
        WHEN age >= 18 THEN '18-25'
    END AS age_band
FROM (SELECT *, floor((DATE '2026-01-01' - dob) / 365.25) AS age FROM silver_customers)
