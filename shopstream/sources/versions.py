"""Versioned tables: streaming writes that cost the size of the micro-batch, not of the table.

Layout: ``<path>/<partition_col>=<value>/v=<version>/part-*.parquet``.  A
micro-batch writes only its changed rows, as version ``v = batch id`` of the
partitions it touches; writing the same version again replaces it, so a
replayed batch changes nothing.  Readers see, per key, the row with the
greatest ``order`` over all versions (ties: the later version).  A filter on
the partition column is a filter on a key, so it is pushed below that
aggregation and prunes partitions.

``compact_versions`` folds all versions into one, so reads stay cheap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.sinks import _remove_own_staging, latest_per_key

VERSION = "v"


def append_version(df: DataFrame, path: str, partition_col: str, version: int) -> None:
    """Write ``df`` as version ``version`` of the partitions it touches (idempotent per version)."""
    (
        df.withColumn(VERSION, F.lit(int(version)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col, VERSION)
        .parquet(path)
    )


def read_versions(spark: SparkSession, path: str, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The current table: per key, the latest row over all versions."""
    stored = spark.read.parquet(path)
    return latest_per_key(stored, keys, [*order, VERSION]).drop(VERSION)


def compact_versions(spark: SparkSession, path: str, keys: list[str], order: list[Column | str],
                     partition_col: str, version: int) -> None:
    """Fold every partition's versions into the single version ``version``.

    ``version`` must be the largest version written so far (the stream's last
    committed batch id): it keeps every folded row ahead of older versions and
    behind every later batch.  The folded rows are staged beside the table,
    which they then replace in one job.
    """
    staging = f"{path.rstrip('/')}_staging-{uuid.uuid4().hex}"
    read_versions(spark, path, keys, order).write.parquet(staging)
    folded = spark.read.parquet(staging).withColumn(VERSION, F.lit(int(version)).cast("long"))
    folded.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col, VERSION).parquet(path)
    _remove_own_staging(spark, staging)
