-- In-person transactions too far from the previous one for the time between them.
-- uses: silver_transactions
WITH steps AS (
    SELECT
        transaction_id, account_id, lag(transaction_id) OVER in_order AS previous_id,
        radians(latitude) AS lat, lag(radians(latitude)) OVER in_order AS previous_lat,
        radians(longitude - lag(longitude) OVER in_order) AS turn,
        date_diff('second', lag(transaction_timestamp) OVER in_order, transaction_timestamp)
            AS gap_seconds
    FROM silver_transactions
    WHERE channel IN ('POS', 'ATM') AND abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW in_order AS (PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id)
)
SELECT
    transaction_id, previous_id, account_id,
    2 * 6371 * asin(sqrt(least(1,
        sin((lat - previous_lat) / 2) ** 2 + cos(lat) * cos(previous_lat) * sin(turn / 2) ** 2
    ))) AS distance_km,
    gap_seconds
FROM steps
WHERE previous_id IS NOT NULL AND distance_km > 100 AND distance_km > gap_seconds / 4
