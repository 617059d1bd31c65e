-- Rows and money by outcome and flag, under each set of the rule table.
-- uses: checked_transactions
WITH tried AS (
    SELECT line_no, amount, issues, unnest((SELECT list(DISTINCT rule_set) FROM dq_rules)) rule_set
    FROM checked_transactions
), ranked_rules AS (
    SELECT *, list_position(['reject', 'quarantine', 'flag', 'correct'], disposition) AS severity
    FROM dq_rules
), routed AS (
    SELECT
        t.rule_set, line_no, amount,
        coalesce(arg_min(disposition, severity), 'clean') AS outcome,
        first(dq_code ORDER BY precedence, dq_code) AS dq_flag
    FROM tried t
    LEFT JOIN ranked_rules r
        ON r.rule_set = t.rule_set AND severity > 0 AND list_contains(issues, issue_type)
    GROUP BY ALL
)
SELECT
    rule_set, outcome, dq_flag, count(*) AS records,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM routed
GROUP BY ALL
