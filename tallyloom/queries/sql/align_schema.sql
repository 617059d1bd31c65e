-- The full and the daily account extracts under one schema.
FROM account_updates UNION ALL BY NAME FROM raw_accounts
