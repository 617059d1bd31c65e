-- Each record of the transaction files as text, with broken lines marked.
-- uses: parsed_transactions
SELECT
    p.* EXCLUDE (line_no, location, metadata),
    location.province AS location_province, location.city AS location_city,
    location.coordinates AS location_coordinates, metadata.device_id AS metadata_device_id,
    metadata.session_id AS metadata_session_id, metadata.retry_flag AS metadata_retry_flag,
    p.line_no IS NULL AS malformed, if(malformed, line, NULL) AS raw_line
FROM transaction_lines l
LEFT JOIN parsed_transactions p ON l.line_no = p.line_no
WHERE trim(line, ' ') != ''
