-- The well-formed records of the transaction files, split into fields.
-- uses: json_objects
SELECT
    line_no,
    line ->> 'transaction_id' AS transaction_id,
    line ->> 'account_id' AS account_id,
    line ->> 'transaction_date' AS transaction_date,
    line ->> 'transaction_time' AS transaction_time,
    line ->> 'transaction_type' AS transaction_type,
    line ->> 'merchant_category' AS merchant_category,
    line ->> 'merchant_subcategory' AS merchant_subcategory,
    CASE json_type(line, '$.amount')
        WHEN 'VARCHAR' THEN '"' || (line ->> 'amount') || '"'
        ELSE nullif(regexp_extract(line, '"amount"\s*:\s*([-0-9][-+.eE0-9]*)', 1), '')
    END AS amount,
    line ->> 'currency' AS currency,
    line ->> 'channel' AS channel,
    {
        province: line ->> '$.location.province',
        city: line ->> '$.location.city',
        coordinates: line ->> '$.location.coordinates'
    } AS location,
    {
        device_id: line ->> '$.metadata.device_id',
        session_id: line ->> '$.metadata.session_id',
        retry_flag: try_cast(line ->> '$.metadata.retry_flag' AS BOOLEAN)
    } AS metadata
FROM json_objects
