-- What each transaction file brought to bronze.
-- uses: read_transactions_jsonl
SELECT
    file_name, count(*) AS records, count(*) FILTER (malformed) AS malformed_records,
    count(merchant_subcategory) AS with_subcategory,
    count(*) FILTER (amount_quoted) AS quoted_amounts,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM read_transactions_jsonl
JOIN transaction_lines USING (line_no)
GROUP BY file_name
