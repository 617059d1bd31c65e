-- Every raw customer row, typed, with its place among the copies of its id.
WITH cleaned AS (
    SELECT line_no, nullif(trim(COLUMNS(* EXCLUDE (line_no)), ' '), '') FROM raw_customers
)
SELECT
    line_no, customer_id, id_number, first_name, last_name,
    CASE
        WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob NOT LIKE '0000%'
            THEN try_cast(dob AS DATE)
        WHEN regexp_full_match(dob, '\d\d/\d\d/\d{4}') AND dob NOT LIKE '%0000'
            THEN try_strptime(dob, '%d/%m/%Y')::DATE
        WHEN regexp_full_match(dob, '-?\d{1,10}')
            THEN DATE '1970-01-01' + floor(try_cast(dob AS BIGINT) / 86400)::INT
    END AS dob,
    upper(gender) AS gender,
    province,
    upper(income_band) AS income_band,
    upper(segment) AS segment,
    if(regexp_full_match(risk_score, '[+-]?\d+'), try_cast(risk_score AS INT), NULL) AS risk_score,
    upper(kyc_status) AS kyc_status,
    product_flags,
    cleaned.dob AS dob_text,
    row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) AS place,
    count(*) OVER (PARTITION BY customer_id) AS copies
FROM cleaned
