-- Per-collection cursors after a load that read the whole document table.
SELECT 'source_docs.' || collection AS workflow_key, max(update_ts) AS last_loaded_ts
FROM source_docs GROUP BY collection
