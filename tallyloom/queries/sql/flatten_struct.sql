-- The location of each raw transaction, as three columns.
SELECT
    line_no, location.province AS location_province, location.city AS location_city,
    location.coordinates AS location_coordinates
FROM raw_transactions
