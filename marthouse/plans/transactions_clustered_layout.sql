-- Clustered rewrite of staged transactions: same rows as staging, only the layout differs.
SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt
FROM transactions
