-- Order-system staging: one current version per collection and document.
SELECT collection, object_id, object_value, update_ts FROM source_docs
WHERE collection IN ('restaurants', 'users', 'orders')
QUALIFY row_number() OVER (PARTITION BY collection, object_id ORDER BY update_ts DESC, object_value DESC) = 1
