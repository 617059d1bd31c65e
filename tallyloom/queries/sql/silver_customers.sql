-- The latest copy of each customer.
-- uses: typed_customers
SELECT
    customer_id, id_number, first_name, last_name, dob, gender, province, income_band, segment,
    risk_score, kyc_status, product_flags
FROM typed_customers
WHERE customer_id IS NOT NULL AND place = 1
