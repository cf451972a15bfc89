-- Days and currencies whose metric transactions found no rate into 420.
WITH t AS (SELECT DISTINCT * FROM transactions),
r AS (
  SELECT DISTINCT CAST(date_update AS DATE) AS day, currency_code, currency_with_div AS rate
  FROM currency_rates WHERE currency_code_with = 420 AND currency_code <> 420)
SELECT CAST(t.transaction_dt AS DATE) AS date_update, t.currency_code, count(*) AS transactions
FROM t LEFT JOIN r ON r.day = CAST(t.transaction_dt AS DATE) AND r.currency_code = t.currency_code
WHERE t.status IN ('done', 'chargeback') AND t.account_number_from > -1 AND t.currency_code <> 420
  AND r.rate IS NULL
GROUP BY ALL
