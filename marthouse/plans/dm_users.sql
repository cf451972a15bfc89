-- User dimension: current version of each users document, ids by ascending user id.
WITH cur AS (
  SELECT object_value FROM source_docs WHERE collection = 'users'
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1),
u AS (
  SELECT json_extract_string(object_value, '$._id') AS user_id,
         json_extract_string(object_value, '$.name') AS user_name,
         json_extract_string(object_value, '$.login') AS user_login
  FROM cur)
SELECT CAST(row_number() OVER (ORDER BY user_id) AS BIGINT) AS id, user_id, user_name, user_login FROM u
