-- The JSON kind of every top-level key, counted per file.
-- uses: json_objects
WITH expectations AS (
    SELECT *, [
        'transaction_id', 'account_id', 'transaction_date', 'transaction_time',
        'transaction_type', 'merchant_category', 'merchant_subcategory', 'amount', 'currency',
        'channel', 'location', 'metadata'
    ] AS declared
    FROM json_objects
), spread AS (
    SELECT *, unnest(list_distinct(declared || json_keys(line))) AS field_name FROM expectations
)
SELECT
    file_name, field_name,
    CASE coalesce(json_type(line, '$."' || field_name || '"'), 'ABSENT')
        WHEN 'ABSENT' THEN 'absent'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS token_kind,
    list_contains(declared, field_name) AS expected,
    count(*) AS records
FROM spread
GROUP BY ALL
