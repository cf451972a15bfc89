-- Delivery-API staging: couriers by id, deliveries by their order id, latest version each.
WITH s AS (
  SELECT collection, object_id AS staged_key, object_id, object_value, update_ts
  FROM source_docs WHERE collection = 'couriers'
  UNION ALL
  SELECT collection, json_extract_string(object_value, '$.order_id') AS staged_key, object_id, object_value, update_ts
  FROM source_docs WHERE collection = 'deliveries' AND json_extract_string(object_value, '$.order_id') IS NOT NULL)
SELECT collection, staged_key, object_value, update_ts FROM s
QUALIFY row_number() OVER (PARTITION BY collection, staged_key
                           ORDER BY update_ts DESC, object_id DESC, object_value DESC) = 1
