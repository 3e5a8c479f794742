"""Readers and writers: raw tables, topics, stored tables and archives."""

from shopstream.sources.sinks import (
    archive_json_lines,
    latest_per_key,
    overwrite_partitions,
    path_exists,
    read_live,
    upsert_partitioned,
    write_keyed_table,
)
from shopstream.sources.tables import (
    read_table,
    read_table_stream,
    scan_stored,
    scan_table,
    spread_small_scan,
    table_path,
)
from shopstream.sources.versions import append_version, compact_versions, read_versions

__all__ = [
    "append_version",
    "compact_versions",
    "read_versions",
    "archive_json_lines",
    "latest_per_key",
    "overwrite_partitions",
    "path_exists",
    "read_live",
    "read_table",
    "read_table_stream",
    "scan_stored",
    "scan_table",
    "spread_small_scan",
    "table_path",
    "upsert_partitioned",
    "write_keyed_table",
]
