-- The line of each account's newest usable update.
-- uses: usable_updates
SELECT DISTINCT ON (account_id) account_id, extract_date, line_no
FROM usable_updates
ORDER BY extract_date DESC, line_no DESC
