-- Orders documents changed after 2022-06-15 00:00 less a two-day look-back.
SELECT object_id, collection, update_ts, object_value FROM source_docs
WHERE collection = 'orders' AND update_ts > TIMESTAMP '2022-06-15 00:00:00' - INTERVAL 2 DAY
