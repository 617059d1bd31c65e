-- The well-formed records of the account files, split into fields.
WITH split AS (
    SELECT line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS pieces
    FROM account_lines
    WHERE line != 'account_id,customer_ref,account_type,account_status,open_date'
        || ',product_tier,mobile_number,digital_channel,credit_limit,current_balance'
        || ',last_activity_date'
), unquoted AS (
    SELECT line_no, list_transform(pieces, lambda piece:
        nullif(if(piece LIKE '"%"', replace(piece[2:-2], '""', '"'), piece), '')) AS fields
    FROM split
    WHERE len(pieces) = 11
)
SELECT
    line_no,
    fields[1] AS account_id,
    fields[2] AS customer_ref,
    fields[3] AS account_type,
    fields[4] AS account_status,
    fields[5] AS open_date,
    fields[6] AS product_tier,
    fields[7] AS mobile_number,
    fields[8] AS digital_channel,
    fields[9] AS credit_limit,
    fields[10] AS current_balance,
    fields[11] AS last_activity_date
FROM unquoted
