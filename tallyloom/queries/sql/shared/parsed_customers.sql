-- The well-formed records of the customer files, split into fields.
WITH split AS (
    SELECT line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS pieces
    FROM customer_lines
    WHERE line != 'customer_id,id_number,first_name,last_name,dob,gender,province'
        || ',income_band,segment,risk_score,kyc_status,product_flags'
), unquoted AS (
    SELECT line_no, list_transform(pieces, lambda piece:
        nullif(if(piece LIKE '"%"', replace(piece[2:-2], '""', '"'), piece), '')) AS fields
    FROM split
    WHERE len(pieces) = 12
)
SELECT
    line_no,
    fields[1] AS customer_id,
    fields[2] AS id_number,
    fields[3] AS first_name,
    fields[4] AS last_name,
    fields[5] AS dob,
    fields[6] AS gender,
    fields[7] AS province,
    fields[8] AS income_band,
    fields[9] AS segment,
    fields[10] AS risk_score,
    fields[11] AS kyc_status,
    fields[12] AS product_flags
FROM unquoted
