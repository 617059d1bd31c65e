-- The accepted live events, with their effect on the balance.
-- uses: checked_events
SELECT *, if(transaction_type IN ('CREDIT', 'REVERSAL'), amount, -amount) AS signed_amount
FROM checked_events
WHERE reason IS NULL
