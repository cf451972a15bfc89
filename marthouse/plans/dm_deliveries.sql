-- Delivery dimension: current versions that pass the not-null, rating and amount rules.
WITH cur AS (
  SELECT object_id, update_ts, object_value AS v FROM source_docs WHERE collection = 'deliveries'
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1),
t AS (
  SELECT object_id, update_ts,
         json_extract_string(v, '$.delivery_id') AS delivery_id,
         json_extract_string(v, '$.order_id') AS order_id,
         json_extract_string(v, '$.courier_id') AS courier_id,
         json_extract_string(v, '$.address') AS address,
         try_strptime(json_extract_string(v, '$.order_ts'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS order_ts,
         try_strptime(json_extract_string(v, '$.delivery_ts'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS delivery_ts,
         TRY_CAST(json_extract_string(v, '$.rate') AS INTEGER) AS rate,
         TRY_CAST(json_extract_string(v, '$.sum') AS DECIMAL(14,2)) AS sum,
         TRY_CAST(json_extract_string(v, '$.tip_sum') AS DECIMAL(14,2)) AS tip_sum
  FROM cur),
acc AS (
  SELECT delivery_id, order_id, courier_id, address, order_ts, delivery_ts, rate, sum, tip_sum FROM t
  WHERE delivery_id IS NOT NULL AND order_id IS NOT NULL AND courier_id IS NOT NULL AND address IS NOT NULL
    AND order_ts IS NOT NULL AND delivery_ts IS NOT NULL AND rate IS NOT NULL AND sum IS NOT NULL
    AND tip_sum IS NOT NULL AND rate BETWEEN 1 AND 5 AND sum > 0)
SELECT * FROM acc
