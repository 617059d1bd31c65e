-- Every raw account row, typed, with its place among the copies of its id.
WITH cleaned AS (
    SELECT line_no, nullif(trim(COLUMNS(* EXCLUDE (line_no)), ' '), '')
    FROM raw_accounts
)
SELECT
    line_no, account_id, customer_ref,
    upper(account_type) AS account_type,
    upper(account_status) AS account_status,
    CASE
        WHEN regexp_full_match(open_date, '\d{4}-\d\d-\d\d') AND open_date NOT LIKE '0000%'
            THEN try_cast(open_date AS DATE)
        WHEN regexp_full_match(open_date, '\d\d/\d\d/\d{4}') AND open_date NOT LIKE '%0000'
            THEN try_strptime(open_date, '%d/%m/%Y')::DATE
        WHEN regexp_full_match(open_date, '-?\d{1,10}')
            THEN DATE '1970-01-01' + floor(try_cast(open_date AS BIGINT) / 86400)::INT
    END AS open_date,
    upper(product_tier) AS product_tier,
    nullif(regexp_replace(mobile_number, '[ \t\n\v\f\r]', '', 'g'), '') AS mobile_number,
    upper(digital_channel) AS digital_channel,
    CASE WHEN regexp_full_match(credit_limit, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(credit_limit AS DECIMAL(18, 2))
    END AS credit_limit,
    CASE WHEN regexp_full_match(current_balance, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(current_balance AS DECIMAL(18, 2))
    END AS current_balance,
    CASE
        WHEN regexp_full_match(last_activity_date, '\d{4}-\d\d-\d\d')
            AND last_activity_date NOT LIKE '0000%'
            THEN try_cast(last_activity_date AS DATE)
        WHEN regexp_full_match(last_activity_date, '\d\d/\d\d/\d{4}')
            AND last_activity_date NOT LIKE '%0000'
            THEN try_strptime(last_activity_date, '%d/%m/%Y')::DATE
        WHEN regexp_full_match(last_activity_date, '-?\d{1,10}')
            THEN DATE '1970-01-01' + floor(try_cast(last_activity_date AS BIGINT) / 86400)::INT
    END AS last_activity_date,
    cleaned.open_date AS open_text,
    cleaned.last_activity_date AS last_activity_text,
    row_number() OVER (PARTITION BY account_id ORDER BY line_no DESC) AS place,
    count(*) OVER (PARTITION BY account_id) AS copies
FROM cleaned
