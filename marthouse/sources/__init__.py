"""Readers: table scans, day-partition windows, cursors and raw documents."""

from marthouse.sources.tables import (
    docs_since,
    latest_versions,
    read_locale_csv,
    read_table,
    scan_days,
    since_id,
    since_ts,
)

__all__ = ["docs_since", "latest_versions", "read_locale_csv", "read_table", "scan_days",
           "since_id", "since_ts"]
