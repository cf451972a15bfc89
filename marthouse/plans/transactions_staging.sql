-- Staged transactions: one row per operation and status time (copies collapse).
SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt
FROM transactions
