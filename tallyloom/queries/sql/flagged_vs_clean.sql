-- The clean and the flagged rows of the fact.
-- uses: gold_fact_transactions
SELECT
    unnest(['clean_records', 'fact_transactions']) AS source,
    unnest([count(*) - count(dq_flag), count(dq_flag)]) AS flagged_count
FROM gold_fact_transactions
