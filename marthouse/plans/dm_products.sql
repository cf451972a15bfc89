-- Product dimension: per product, the item entry of the latest order row (ties: larger order id).
WITH o AS (
  SELECT update_ts, json_extract_string(object_value, '$._id') AS order_id,
         json_extract_string(object_value, '$.restaurant.id') AS restaurant_id,
         unnest(CAST(json_extract(object_value, '$.order_items') AS JSON[])) AS it
  FROM source_docs WHERE collection = 'orders'),
i AS (
  SELECT json_extract_string(it, '$.id') AS product_id, update_ts, order_id,
         json_extract_string(it, '$.name') AS product_name,
         TRY_CAST(json_extract_string(it, '$.price') AS DECIMAL(14,2)) AS product_price, restaurant_id
  FROM o),
b AS (
  SELECT * FROM i
  QUALIFY row_number() OVER (PARTITION BY product_id
                             ORDER BY update_ts DESC, order_id DESC, product_name DESC, product_price DESC,
                                      restaurant_id DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS id, product_id, product_name, product_price,
       restaurant_id, update_ts AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
FROM b
