-- Time dimension: distinct order times over every order row.
WITH t AS (
  SELECT DISTINCT try_strptime(json_extract_string(object_value, '$.date'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS ts
  FROM source_docs WHERE collection = 'orders')
SELECT CAST(row_number() OVER (ORDER BY ts) AS BIGINT) AS id, ts,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, strftime(ts, '%H:%M:%S') AS time, CAST(ts AS DATE) AS date
FROM t WHERE ts IS NOT NULL
