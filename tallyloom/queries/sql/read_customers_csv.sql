-- Each record of the customer files, with broken lines marked.
-- uses: parsed_customers
SELECT
    l.line_no, p.* EXCLUDE (line_no),
    p.line_no IS NULL AS malformed,
    if(malformed, line, NULL) AS raw_line
FROM customer_lines l
LEFT JOIN parsed_customers p ON l.line_no = p.line_no
WHERE trim(line, ' ') != ''
    AND line != 'customer_id,id_number,first_name,last_name,dob,gender,province'
        || ',income_band,segment,risk_score,kyc_status,product_flags'
