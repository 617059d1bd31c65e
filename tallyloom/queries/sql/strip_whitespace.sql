-- Mobile numbers, as delivered and without white space.
-- uses: typed_accounts
SELECT
    line_no,
    r.mobile_number AS raw_mobile_number, t.mobile_number
FROM raw_accounts r
JOIN typed_accounts t USING (line_no)
