-- Every run from the tables as they were before it, compared with the run before.
WITH days AS (
  SELECT CAST(update_ts AS DATE) + 1 AS run_date FROM source_docs
  UNION SELECT CAST(event_ts AS DATE) + 1 FROM bonus_outbox),
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS number FROM days),
sales AS (
  SELECT event_ts, json_extract_string(event_value, '$.order_id') AS order_id,
         unnest(CAST(json_extract(event_value, '$.product_payments') AS JSON[])) AS p
  FROM bonus_outbox WHERE event_type = 'bonus_transaction'),
amounts AS (
  SELECT order_id, event_ts,
         0.75 * coalesce(TRY_CAST(json_extract_string(p, '$.quantity') AS INTEGER), 0)
              * coalesce(TRY_CAST(json_extract_string(p, '$.price') AS DECIMAL(14,4)), 0)
         - coalesce(TRY_CAST(json_extract_string(p, '$.bonus_payment') AS DECIMAL(14,4)), 0) AS amount
  FROM sales),
versions AS (
  SELECT DISTINCT object_id AS order_id, update_ts, json_extract_string(object_value, '$.restaurant.id') AS restaurant_id,
         CAST(try_strptime(json_extract_string(object_value, '$.date'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS DATE) AS settlement_date
  FROM source_docs WHERE collection = 'orders'),
known AS (
  SELECT r.number, v.order_id, arg_max(v.restaurant_id, v.update_ts) AS restaurant_id, arg_max(v.settlement_date, v.update_ts) AS settlement_date
  FROM runs r JOIN versions v ON v.update_ts < r.run_date GROUP BY ALL),
sold AS (
  SELECT r.number, a.order_id, sum(a.amount) AS amount FROM runs r JOIN amounts a ON a.event_ts < r.run_date GROUP BY ALL),
rewards AS (
  SELECT number, restaurant_id, settlement_date, CAST(sum(amount) AS DECIMAL(14,2)) AS reward
  FROM known JOIN sold USING (number, order_id) GROUP BY ALL),
steps AS (
  SELECT coalesce(a.number, b.number + 1) AS number, coalesce(a.restaurant_id, b.restaurant_id) AS restaurant_id,
         coalesce(a.settlement_date, b.settlement_date) AS settlement_date,
         CAST(coalesce(b.reward, 0) AS DECIMAL(14,2)) AS previous_reward, CAST(coalesce(a.reward, 0) AS DECIMAL(14,2)) AS reward
  FROM rewards a FULL JOIN rewards b ON a.number = b.number + 1 AND a.restaurant_id = b.restaurant_id AND a.settlement_date = b.settlement_date)
SELECT r.run_date, restaurant_id, settlement_date, previous_reward, reward, CAST(reward - previous_reward AS DECIMAL(14,2)) AS payout
FROM steps JOIN runs r USING (number) WHERE reward <> previous_reward
