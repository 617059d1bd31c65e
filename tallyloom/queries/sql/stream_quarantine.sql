-- The live events that are refused.
-- uses: checked_events
SELECT line_no, file_name, transaction_id, account_id, reason
FROM checked_events
WHERE reason IS NOT NULL
