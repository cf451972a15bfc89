"""Writers and table maintenance: upserts, insert-if-absent, stable keys, cursors."""

from marthouse.sinks.tables import (
    advance_cursor,
    assign_keys,
    insert_missing,
    merge_latest,
    read_or_empty,
    replace_table,
    upsert,
    write_clustered,
    write_partitions,
)

__all__ = ["advance_cursor", "assign_keys", "insert_missing", "merge_latest", "read_or_empty", "replace_table",
           "upsert", "write_clustered", "write_partitions"]
