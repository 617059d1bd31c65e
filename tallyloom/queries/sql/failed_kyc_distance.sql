-- Each customer with the nearest one who failed the identity check.
-- uses: customer_links
WITH RECURSIVE reached (customer_id, hops, nearest_failed_id) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM silver_customers WHERE kyc_status = 'FAILED'
    UNION ALL
    SELECT other_id, min(hops) + 1, min(nearest_failed_id)
    FROM reached
    JOIN customer_links USING (customer_id)
    WHERE other_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY other_id
)
FROM reached
