-- Each record of the account files, with broken lines marked.
-- uses: parsed_accounts
SELECT p.* EXCLUDE (line_no), p.line_no IS NULL AS malformed, if(malformed, line, NULL) AS raw_line
FROM account_lines l
LEFT JOIN parsed_accounts p ON l.line_no = p.line_no
WHERE trim(line, ' ') != ''
    AND line != 'account_id,customer_ref,account_type,account_status,open_date,product_tier'
        || ',mobile_number,digital_channel,credit_limit,current_balance,last_activity_date'
