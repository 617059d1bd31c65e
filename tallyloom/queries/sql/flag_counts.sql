-- The published transactions under each flag.
-- uses: silver_transactions
SELECT dq_flag, count(*) AS record_count FROM silver_transactions GROUP BY ALL
