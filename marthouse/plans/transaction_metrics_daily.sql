-- Daily metrics per sending currency, amounts converted into 420.
WITH t AS (SELECT DISTINCT * FROM transactions),
r AS (
  SELECT DISTINCT CAST(date_update AS DATE) AS day, currency_code, currency_with_div AS rate
  FROM currency_rates WHERE currency_code_with = 420 AND currency_code <> 420),
m AS (
  SELECT CAST(t.transaction_dt AS DATE) AS date_update, t.currency_code AS currency_from, t.account_number_from,
         CASE WHEN r.rate IS NOT NULL THEN t.amount / CAST(r.rate AS DOUBLE) ELSE CAST(t.amount AS DOUBLE) END AS a
  FROM t LEFT JOIN r ON r.day = CAST(t.transaction_dt AS DATE) AND r.currency_code = t.currency_code
  WHERE t.status IN ('done', 'chargeback') AND t.account_number_from > -1)
SELECT date_update, currency_from, sum(a) AS amount_total, count(*) AS cnt_transactions,
       count(*) / count(DISTINCT account_number_from) AS avg_transactions_per_account,
       count(DISTINCT account_number_from) AS cnt_accounts_make_transactions
FROM m GROUP BY ALL
