-- Staged currency rates: one row per day and currency pair (copies collapse).
SELECT DISTINCT date_update, currency_code, currency_code_with, currency_with_div FROM currency_rates
