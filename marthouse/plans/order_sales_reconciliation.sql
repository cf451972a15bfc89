-- Orders whose loyalty sales differ from their cost, and sales of orders without a document.
WITH o AS (
  SELECT object_id AS order_id, json_extract_string(object_value, '$.final_status') AS order_status,
         TRY_CAST(json_extract_string(object_value, '$.cost') AS DECIMAL(24,8)) AS cost
  FROM source_docs WHERE collection = 'orders'
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) = 1),
e AS (
  SELECT id, json_extract_string(event_value, '$.order_id') AS order_id,
         CAST(json_extract(event_value, '$.product_payments') AS JSON[]) AS items
  FROM bonus_outbox WHERE event_type = 'bonus_transaction'),
item AS (SELECT order_id, unnest(items) AS i FROM e),
sold AS (
  SELECT order_id, sum(TRY_CAST(json_extract_string(i, '$.quantity') AS DECIMAL(12,4))
                       * TRY_CAST(json_extract_string(i, '$.price') AS DECIMAL(20,6))) AS amount
  FROM item GROUP BY order_id),
sent AS (SELECT order_id, count(*) AS transactions FROM e WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (
  SELECT order_id, order_status, coalesce(transactions, 0) AS transactions, o.order_id IS NOT NULL AS known,
         CAST(CASE WHEN order_status = 'CLOSED' THEN coalesce(cost, 0) ELSE 0 END AS DECIMAL(14,2)) AS expected_sum,
         CAST(coalesce(amount, 0) AS DECIMAL(14,2)) AS sold_sum
  FROM o FULL JOIN sent USING (order_id) LEFT JOIN sold USING (order_id))
SELECT order_id, order_status, transactions, expected_sum, sold_sum,
       CAST(sold_sum - expected_sum AS DECIMAL(14,2)) AS difference
FROM r WHERE sold_sum <> expected_sum OR NOT known
