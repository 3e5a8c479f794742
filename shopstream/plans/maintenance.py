"""Maintenance of the versioned tables written by the streams.

Each stream appends one version per micro-batch; compaction folds a table's
versions into one, so reads scan one file set per partition again.  Run it
between micro-batches of the stream that owns the table (for example from a
scheduled job that pauses the stream), with ``version`` equal to the stream's
last committed batch id: later batches then get larger versions and still win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shopstream.sources.versions import compact_versions

# Table kind -> (keys, ordering columns, partition column) of the stream that writes it.
STREAM_TABLES = {
    "dau": (["log_date", "mid"], lambda: [-F.col("ts"), -F.col("line_id")], "log_date"),
    "orders": (["id"], lambda: ["seq", "row_pos"], "create_date"),
    "sale_detail": (["order_detail_id"], lambda: ["l_seq", "l_pos", "o_seq", "o_pos"], "dt"),
    "users": (["id"], lambda: ["seq", "row_pos"], "bucket"),
    "sale_rows": (["topic", "id"], lambda: ["seq", "row_pos"], "topic"),
    "gmv_by_minute": (["id"], lambda: ["seq", "row_pos"], "bucket"),
    "action_rate": (["window_start", "evid", "mid"], lambda: [], "day"),
}


def compact_stream_table(spark: SparkSession, kind: str, path: str, version: int) -> None:
    """Fold the versions of a stream table of ``kind`` (see ``STREAM_TABLES``) into ``version``."""
    if kind not in STREAM_TABLES:
        raise ValueError(f"unknown table kind {kind!r}; expected one of {sorted(STREAM_TABLES)}")
    keys, order, partition_col = STREAM_TABLES[kind]
    compact_versions(spark, path, keys, order(), partition_col, version)
