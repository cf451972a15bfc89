-- Courier ids from an empty mapping: rank of the id in ascending text order.
SELECT natural_key, CAST(row_number() OVER (ORDER BY natural_key) AS BIGINT) AS id
FROM (SELECT DISTINCT object_id AS natural_key FROM source_docs WHERE collection = 'couriers')
