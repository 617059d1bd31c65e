-- The pairs of products that customers hold, with their lift.
-- uses: silver_customers
WITH held AS (
    SELECT DISTINCT customer_id, upper(trim(piece, ' ')) AS product
    FROM (SELECT customer_id, unnest(string_split(product_flags, '|')) piece FROM silver_customers)
    WHERE trim(piece, ' ') != ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holders FROM held
)
SELECT
    a.product AS product_a, b.product AS product_b, count(*) AS customers_both,
    a.holders AS customers_a, b.holders AS customers_b,
    count(*) * (SELECT count(DISTINCT customer_id) FROM held) / (a.holders * b.holders) AS lift
FROM counted a
JOIN counted b ON a.customer_id = b.customer_id AND a.product < b.product
GROUP BY a.product, b.product, a.holders, b.holders
