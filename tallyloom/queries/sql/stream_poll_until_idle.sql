-- What each file of the feed brought.
-- uses: stream_accepted_events
SELECT
    e.file_name, count(*) AS events, count(a.line_no) AS accepted, count(dq_flag) AS repaired,
    events - accepted AS refused, count(DISTINCT account_id) AS accounts_touched,
    coalesce(sum(if(transaction_type IN ('CREDIT', 'REVERSAL'), amount, -amount)), 0)
        ::DECIMAL(28, 2) AS net_amount
FROM (SELECT DISTINCT file_name, line_no FROM stream_events) e
LEFT JOIN stream_accepted_events a ON a.line_no = e.line_no
GROUP BY e.file_name
