-- The customers with all their fields, numbered by id, with calendar age.
-- uses: silver_customers
SELECT
    row_number() OVER (ORDER BY customer_id) AS customer_sk,
    customer_id, id_number, first_name, last_name, dob,
    (2026 - year(dob) - (dayofyear(dob) > 1)::INT)::INT AS age,
    CASE
        WHEN age >= 65 THEN '65_PLUS'
        WHEN age >= 55 THEN '55_64'
        WHEN age >= 45 THEN '45_54'
        WHEN age >= 35 THEN '35_44'
        WHEN age >= 25 THEN '25_34'
        WHEN age >= 18 THEN '18_24'
        WHEN age < 18 THEN 'UNDER_18'
        ELSE 'UNKNOWN'
    END AS age_band,
    gender, province, income_band, segment, risk_score, kyc_status, product_flags
FROM silver_customers
