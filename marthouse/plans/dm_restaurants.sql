-- Restaurant dimension: current version of each restaurant document.
WITH cur AS (
  SELECT object_value, update_ts FROM source_docs WHERE collection = 'restaurants'
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1),
r AS (
  SELECT json_extract_string(object_value, '$._id') AS restaurant_id,
         json_extract_string(object_value, '$.name') AS restaurant_name,
         update_ts AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM cur)
SELECT CAST(row_number() OVER (ORDER BY restaurant_id) AS BIGINT) AS id, restaurant_id, restaurant_name,
       active_from, active_to FROM r
