-- The lines of the transaction files that are one complete JSON object.
SELECT * FROM transaction_lines WHERE json_valid(line) AND regexp_matches(line, '^\s*\{')
