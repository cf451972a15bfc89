-- Daily settlement per restaurant from loyalty sales joined to the latest order version.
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
  FROM ei),
ord AS (
  SELECT json_extract_string(object_value, '$._id') AS order_id,
         json_extract_string(object_value, '$.final_status') AS final_status,
         json_extract_string(object_value, '$.restaurant.id') AS restaurant_id,
         json_extract_string(object_value, '$.user.id') AS user_id,
         try_strptime(json_extract_string(object_value, '$.date'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS order_ts
  FROM source_docs WHERE collection = 'orders'
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1),
rest AS (
  SELECT json_extract_string(object_value, '$._id') AS restaurant_id,
         json_extract_string(object_value, '$.name') AS restaurant_name
  FROM source_docs WHERE collection = 'restaurants'
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1),
agg AS (
  SELECT o.restaurant_id, CAST(o.order_ts AS DATE) AS settlement_date,
         count(DISTINCT s.order_id) AS orders_count, sum(s.quantity * s.price) AS total,
         sum(s.bonus_payment) AS bp, sum(s.bonus_grant) AS bg
  FROM sales s JOIN ord o USING (order_id) GROUP BY ALL)
SELECT a.restaurant_id, r.restaurant_name, a.settlement_date, CAST(a.orders_count AS BIGINT) AS orders_count,
       CAST(a.total AS DECIMAL(14,2)) AS orders_total_sum, CAST(a.bp AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(a.bg AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(a.total * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(a.total - a.total * 0.25 - a.bp AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM agg a LEFT JOIN rest r USING (restaurant_id)
