"""Readers for the raw input tables and for stored tables.

Raw tables are Parquet, one folder or file per table under a data root, read
with the explicit schemas of :mod:`shopstream.schemas` so scans prune columns
and push filters down without schema inference.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.schemas import RAW_TABLES
from shopstream.sources.sinks import _hadoop_path

#: Stored bytes of a raw table for one task: some 400,000 log lines, which take about 200 MB once parsed and sorted.
TASK_BYTES = 8 << 20
#: Rows of a raw table for one task, however well they are compressed: 100,000 change entries take about 100 MB once sorted.
TASK_ROWS = 100_000
#: A table stored in fewer bytes is not worth counting.
COUNTED_BYTES = 1 << 20
#: Every map task writes to every reduce task; beyond this number tasks grow instead, and sorts spill.
MOST_TASKS = 10_000
MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: Rows of the raw feeds take many times their shuffled bytes once they are sorted in memory.
MOST_MERGED = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table under a data root."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (``app_log_lines``, ``cdc_entries``, ...) as a static DataFrame.

    A large table also raises the session's number of tasks, see :func:`divide_work`.
    """
    reader, path = spark.read, table_path(data_dir, name)
    schema = RAW_TABLES.get(name)
    if schema is None:
        return reader.parquet(path)
    rows = reader.schema(schema).parquet(path)
    named, fs = _hadoop_path(spark, path)  # may hold wildcards
    stored_bytes = sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(named) or [])
    divide_work(spark, stored_bytes, rows.count() if stored_bytes >= COUNTED_BYTES else 0)  # reads only the files' footers
    return rows


def divide_work(spark: SparkSession, stored_bytes: int, stored_rows: int = 0) -> None:
    """Let scans and shuffles have a task for every ``TASK_BYTES`` and ``TASK_ROWS`` of input, so that tasks don't grow with the feed.

    Sets the session's least number of scan tasks and the number of shuffle
    partitions that adaptive execution begins with, and merges into partitions
    of 16 MB unless the session names a smaller size.  Numbers are never lowered.
    """
    tasks = min(MOST_TASKS, math.ceil(max(stored_bytes / TASK_BYTES, stored_rows / TASK_ROWS)))
    for setting, default in (("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism),
                             ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", spark.conf.get("spark.sql.shuffle.partitions"))):
        if tasks > int(spark.conf.get(setting, None) or default):
            spark.conf.set(setting, tasks)
            named = spark.conf.get(MERGED_SIZE, None)
            if named is None or spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(named) > MOST_MERGED:
                spark.conf.set(MERGED_SIZE, f"{MOST_MERGED}b")


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a static scan over all cores when it yields fewer partitions than the cluster has cores.

    A raw table stored as a few large row groups would otherwise be parsed by a
    few tasks.  Rows are spread by a hash of their position in the scan, which
    is fixed for a given file split (so a retried task sends each row to the
    same place) and unrelated to any key: even a heavily repeated key cannot
    concentrate in one task.  The de-duplication that follows still collapses
    copies map-side before its own shuffle.  A scan that is already wide (the
    normal case for large inputs) is returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, F.monotonically_increasing_id())


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landing folder of Parquet files of one raw table as a stream.

    New files are picked up in the order they appear; ``max_files_per_trigger``
    bounds a micro-batch.
    """
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def scan_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored (partitioned) table with partition discovery."""
    return spark.read.option("basePath", path).parquet(path)


def scan_table(spark: SparkSession, source: str, table: str | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read a report table from a Parquet folder, or from a database when ``source`` is a JDBC URL.

    The JDBC form needs the database's driver on the classpath; filters on the
    result are pushed into the database query where the driver allows.
    """
    if source.startswith("jdbc:"):
        if not table:
            raise ValueError("a JDBC source needs a table name")
        return spark.read.jdbc(source, table, properties=properties or {})
    return scan_stored(spark, source)
