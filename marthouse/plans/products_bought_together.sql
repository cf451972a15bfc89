-- Product pairs of the current order documents by a self-join of order and product.
WITH cur AS (
  SELECT object_id, arg_max(object_value, update_ts) AS v FROM source_docs WHERE collection = 'orders' GROUP BY object_id),
items AS (SELECT object_id, unnest(CAST(json_extract(v, '$.order_items') AS JSON[])) AS item FROM cur),
held AS (
  SELECT DISTINCT object_id, json_extract_string(item, '$.id') AS product FROM items WHERE json_extract_string(item, '$.id') IS NOT NULL),
single AS (SELECT product, count(*) AS n FROM held GROUP BY product),
pairs AS (
  SELECT a.product AS product_left, b.product AS product_right, count(*) AS orders_together
  FROM held a JOIN held b ON a.object_id = b.object_id AND a.product < b.product GROUP BY ALL)
SELECT product_left, product_right, orders_together, l.n AS orders_left, r.n AS orders_right,
       orders_together::DOUBLE * (SELECT count(DISTINCT object_id) FROM held) / (l.n::DOUBLE * r.n) AS lift
FROM pairs JOIN single l ON l.product = product_left JOIN single r ON r.product = product_right
