-- Delivery fields that are absent, JSON null or unreadable as their type.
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
f AS (
  SELECT object_id, update_ts, unnest([
    CASE WHEN delivery_id IS NULL THEN 'delivery_id' END, CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN courier_id IS NULL THEN 'courier_id' END, CASE WHEN address IS NULL THEN 'address' END,
    CASE WHEN order_ts IS NULL THEN 'order_ts' END, CASE WHEN delivery_ts IS NULL THEN 'delivery_ts' END,
    CASE WHEN rate IS NULL THEN 'rate' END, CASE WHEN sum IS NULL THEN 'sum' END,
    CASE WHEN tip_sum IS NULL THEN 'tip_sum' END]) AS field
  FROM t)
SELECT object_id, update_ts, field FROM f WHERE field IS NOT NULL
