-- Every raw transaction and every distinct live event, typed and checked on its own.
WITH delivered AS (
    SELECT 'batch' AS feed, * FROM raw_transactions
    UNION ALL BY NAME
    SELECT DISTINCT 'stream' AS feed, * FROM stream_events
), cleaned AS (
    SELECT
        feed, line_no, file_name, arrived_at,
        nullif(trim(transaction_id, ' '), '') AS transaction_id,
        nullif(trim(account_id, ' '), '') AS account_id,
        nullif(trim(transaction_date, ' '), '') AS date_text,
        nullif(trim(transaction_time, ' '), '') AS time_text,
        upper(nullif(trim(transaction_type, ' '), '')) AS transaction_type,
        upper(nullif(trim(merchant_category, ' '), '')) AS merchant_category,
        nullif(trim(merchant_subcategory, ' '), '') AS merchant_subcategory,
        trim(amount, ' ') LIKE '"%"' AS quoted,
        nullif(trim(if(quoted, trim(amount, ' ')[2:-2], amount), ' '), '') AS amount_text,
        currency AS raw_currency,
        upper(nullif(trim(currency, ' '), '')) AS currency_code,
        upper(nullif(trim(channel, ' '), '')) AS channel,
        nullif(trim(location.province, ' '), '') AS province,
        nullif(trim(location.city, ' '), '') AS city,
        trim(split_part(location.coordinates, ',', 1), ' ') AS latitude_text,
        trim(split_part(location.coordinates, ',', 2), ' ') AS longitude_text,
        nullif(trim(metadata.device_id, ' '), '') AS device_id,
        metadata.retry_flag AS retry_flag
    FROM delivered
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text NOT LIKE '0000%'
            THEN try_cast(date_text AS DATE)
        WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4}') AND date_text NOT LIKE '%0000'
            THEN try_strptime(date_text, '%d/%m/%Y')::DATE
        WHEN regexp_full_match(date_text, '-?\d{1,10}')
            THEN DATE '1970-01-01' + floor(try_cast(date_text AS BIGINT) / 86400)::INT
    END AS transaction_date,
    regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AS iso,
    CASE WHEN regexp_full_match(time_text, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_cast(time_text AS TIME)
    END AS time_of_day,
    transaction_date + time_of_day AS transaction_timestamp,
    CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(amount_text AS DECIMAL(18, 2))
    END AS amount,
    if(currency_code IN ('ZAR', 'R', 'RANDS', '710'), 'ZAR', NULL) AS currency,
    CASE WHEN regexp_full_match(latitude_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(latitude_text AS DOUBLE)
    END AS latitude,
    CASE WHEN regexp_full_match(longitude_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(longitude_text AS DOUBLE)
    END AS longitude,
    (transaction_id || account_id || date_text || time_text || transaction_type || amount_text
        || currency_code) IS NULL AS incomplete,
    transaction_type NOT IN ('DEBIT', 'CREDIT', 'FEE', 'REVERSAL')
        OR channel NOT IN ('POS', 'APP', 'ATM', 'EFT', 'USSD', 'INTERNAL') AS unlisted
FROM cleaned
