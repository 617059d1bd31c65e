-- Each customer with the smallest id that it can reach.
-- uses: customer_links
WITH RECURSIVE reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION
    SELECT other_id, origin FROM reached JOIN customer_links USING (customer_id)
    WHERE origin < other_id
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
