-- Each staged transaction with its amount divided by that day's rate into 420, or passed through.
WITH t AS (SELECT DISTINCT * FROM transactions),
r AS (
  SELECT DISTINCT CAST(date_update AS DATE) AS day, currency_code, currency_with_div AS rate
  FROM currency_rates WHERE currency_code_with = 420 AND currency_code <> 420)
SELECT t.operation_id, t.transaction_dt, t.currency_code, t.amount,
       CASE WHEN r.rate IS NOT NULL THEN t.amount / CAST(r.rate AS DOUBLE) ELSE CAST(t.amount AS DOUBLE) END
         AS amount_base,
       r.rate IS NOT NULL AS rate_found
FROM t LEFT JOIN r ON r.day = CAST(t.transaction_dt AS DATE) AND r.currency_code = t.currency_code
