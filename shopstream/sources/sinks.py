"""Table writers: keyed upserts into date-partitioned Parquet tables, daily archives.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions a batch
touches: the stored rows of those partitions are merged with the new rows
(latest version per key wins), staged under the table's ``_staging`` folder,
and then swapped in with a dynamic partition overwrite.  The result depends
only on the stored rows and the batch, so replaying a batch changes nothing.

A key whose partition changes is moved: the partition that held it is rewritten
too.  Assumption: one writer updates a table at a time.  Users who need concurrent writers should
use a table format with transactional MERGE.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any Hadoop-supported file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)


def in_partitions(column: str, values: Iterable) -> Column:
    """Whether a partition column is one of ``values``; as these are literals, other partitions are not read."""
    values = set(values)
    known = F.col(column).isin(values - {None})
    return known | F.col(column).isNull() if None in values else known


def _remove_own_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same call."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value (a struct comparison).

    Runs as a hash aggregate with a partial (map-side) step, so a hot key is
    reduced before the shuffle instead of being sorted in one task.
    """
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    payload = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, order_struct).alias("_row"))
        .select("_row.*")
    )


def upsert_partitioned(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
    order: list[Column | str] | None = None,
    columns: list[str] | None = None,
    keys_move: bool = True,
) -> DataFrame:
    """Merge ``updates`` into the Parquet table at ``path``, keyed by ``keys``.

    Per key, the row with the greatest ``order`` columns wins; without
    ``order`` the new row wins over the stored one.  ``columns`` are the stored
    columns (default: all of ``updates``).  To delete a key, store a row with a
    true ``_tombstone`` column and read the table with :func:`read_live`.
    Only partitions of ``updates`` and those that hold one of its keys are
    rewritten; looking for the latter reads the table's key columns, which
    ``keys_move=False`` saves where a key determines its partition.  Returns
    the stored table.
    """
    columns = columns or updates.columns
    schema = updates.select(*columns).schema
    rank = list(order or []) + ["_is_new"]
    if not path_exists(spark, path):
        merged = latest_per_key(updates.withColumn("_is_new", F.lit(1)), keys, rank).select(*columns)
        merged.write.mode("overwrite").partitionBy(partition_col).parquet(path)
        return spark.read.schema(schema).parquet(path).select(*columns)

    # Updates and merged rows may read the target, so both are staged before it is overwritten.
    root = path.rstrip("/")
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    updates.select(*columns).write.parquet(f"{staging}/updates")
    new_rows = spark.read.schema(schema).parquet(f"{staging}/updates")
    stored = spark.read.schema(schema).parquet(path).select(*columns)

    def partitions(rows: DataFrame) -> set:
        return {r[0] for r in rows.select(partition_col).distinct().collect()}

    touched = partitions(new_rows)
    if keys_move and partition_col not in keys:
        touched |= partitions(stored.select(*keys, partition_col).join(new_rows.select(*keys), keys, "left_semi"))
    both = stored.where(in_partitions(partition_col, touched)).withColumn("_is_new", F.lit(0)).unionByName(
        new_rows.withColumn("_is_new", F.lit(1)))
    latest_per_key(both, keys, rank).select(*columns).write.partitionBy(partition_col).parquet(f"{staging}/merged")
    merged = spark.read.schema(schema).parquet(f"{staging}/merged").select(*columns)
    overwrite_partitions(merged, path, partition_col)
    for value in touched - partitions(merged):  # all its keys have moved away
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        merged.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{root}/{partition_col}={folder}")
    _remove_own_staging(spark, staging)
    return spark.read.schema(schema).parquet(path).select(*columns)


def read_live(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read an upserted table without its deleted keys (rows whose ``_tombstone`` is true)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    stored = reader.parquet(path)
    if "_tombstone" not in stored.columns:
        return stored
    return stored.where(~F.col("_tombstone")).drop("_tombstone")


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df`` (idempotent backfill write)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_keyed_table(df: DataFrame, path: str) -> None:
    """Write a whole (unpartitioned) table, replacing any previous version."""
    df.write.mode("overwrite").parquet(path)


def archive_json_lines(df: DataFrame, path: str, date_col: str, text_col: str) -> None:
    """Keep each line as one text line in daily folders ``<date_col>=yyyy-MM-dd``, in gzip files.

    Days present in ``df`` are replaced as a whole, so a rerun leaves the archive
    unchanged.
    """
    (
        df.select(F.col(text_col).alias("value"), F.col(date_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .text(path, compression="gzip")
    )
