-- Product sales fact: one row per item of each loyalty transaction event.
WITH e AS (
  SELECT id AS event_id, json_extract_string(event_value, '$.order_id') AS order_id,
         CAST(json_extract(event_value, '$.product_payments') AS JSON[]) AS pp
  FROM bonus_outbox WHERE event_type = 'bonus_transaction'),
ei AS (
  SELECT event_id, order_id, unnest(range(len(pp))) AS item_position, unnest(pp) AS p FROM e),
sales AS (
  SELECT event_id, CAST(item_position AS INTEGER) AS item_position, order_id,
         json_extract_string(p, '$.product_id') AS product_id,
         TRY_CAST(json_extract_string(p, '$.quantity') AS INTEGER) AS quantity,
         TRY_CAST(json_extract_string(p, '$.price') AS DECIMAL(24,8)) AS price,
         TRY_CAST(json_extract_string(p, '$.bonus_payment') AS DECIMAL(24,8)) AS bonus_payment,
         TRY_CAST(json_extract_string(p, '$.bonus_grant') AS DECIMAL(24,8)) AS bonus_grant
  FROM ei)
SELECT event_id, item_position, order_id, product_id, quantity AS count,
       CAST(price AS DECIMAL(14,2)) AS price, CAST(quantity * price AS DECIMAL(14,2)) AS total_sum,
       CAST(bonus_payment AS DECIMAL(14,2)) AS bonus_payment, CAST(bonus_grant AS DECIMAL(14,2)) AS bonus_grant
FROM sales
