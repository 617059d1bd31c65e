-- Coordinates, as delivered and as two numbers.
-- uses: typed_transactions
SELECT
    line_no,
    location.coordinates AS coordinates, latitude, longitude
FROM raw_transactions r
JOIN typed_transactions t USING (line_no)
