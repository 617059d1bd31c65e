-- Province and segment, as delivered and cleaned.
-- uses: typed_customers
SELECT
    line_no,
    r.province AS raw_province, t.province,
    r.segment AS raw_segment, t.segment
FROM raw_customers r
JOIN typed_customers t USING (line_no)
