-- Each customer's age by both methods.
-- uses: wide_dim_customers
SELECT
    customer_id, floor((DATE '2026-01-01' - dob) / 365.25)::INT AS age_in_mean_years,
    age AS calendar_age
FROM wide_dim_customers
