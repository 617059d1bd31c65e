-- The customers and birth dates of each published age band.
-- uses: gold_dim_customers
SELECT age_band, count(*) AS customer_count, min(dob) AS first_dob, max(dob) AS last_dob
FROM gold_dim_customers
JOIN silver_customers USING (customer_id)
GROUP BY ALL
