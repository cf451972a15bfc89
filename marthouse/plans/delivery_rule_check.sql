-- Delivery range-rule violations; a missing operand passes.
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
    CASE WHEN NOT COALESCE(rate BETWEEN 1 AND 5, TRUE) THEN 'rate_range' END,
    CASE WHEN NOT COALESCE(sum > 0, TRUE) THEN 'sum_positive' END,
    CASE WHEN NOT COALESCE(tip_sum >= 0, TRUE) THEN 'tip_non_negative' END]) AS rule
  FROM t)
SELECT object_id, update_ts, rule FROM f WHERE rule IS NOT NULL
