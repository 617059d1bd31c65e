-- How many transactions pass and fail the validity checks.
-- uses: transaction_validity_flags
SELECT
    count(*) AS total_count,
    count(*) FILTER (dq_is_valid) AS valid_count,
    count(*) FILTER (NOT dq_is_valid) AS invalid_count
FROM transaction_validity_flags
