-- Each raw transaction whose id is repeated.
-- uses: typed_transactions
SELECT line_no, transaction_id, place > 1 AS is_extra_copy FROM typed_transactions WHERE copies > 1
