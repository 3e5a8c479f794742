"""Tables kept as snapshots: every change gives a new table at once, and the old one stays readable.

Layout: ``<path>/c=<commit>/<partition column>=<value>/part-*.parquet`` holds the
rows, ``<path>/_snapshots/<version>.json`` names the folders that make up a
version.  A change writes its rows to folders of its own and then publishes the
next version by renaming one file, which succeeds for one writer only: a crash
at any moment leaves the old table or the new one, and of two writers that
began from the same version the second is refused.

Partitions that a change doesn't touch are shared by both versions, so a change
costs what it touches, and two versions are compared by reading only where
they differ.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from shopstream.sources.sinks import _hadoop_path, _remove_own_staging, ensure_folder, in_partitions

LOG = "_snapshots"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWrite(RuntimeError):
    """Another writer published the version that this one was about to publish."""


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its schema, partition column and the folders that hold its rows."""

    path: str
    version: int
    schema: T.StructType
    partition_col: str
    folders: tuple[str, ...]

    def read(self, spark: SparkSession, folders: Iterable[str] | None = None) -> DataFrame:
        """The rows of this version, or of some of its folders; filters on the partition column skip folders."""
        folders = self.folders if folders is None else tuple(folders)
        if not folders:
            return spark.createDataFrame([], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{f}" for f in folders]).select(*self.schema.names)


def latest_snapshot(spark: SparkSession, path: str) -> Snapshot | None:
    """The current version of the table at ``path``; None if there is no such table."""
    path = path.rstrip("/")
    log, fs = _hadoop_path(spark, f"{path}/{LOG}")
    if not fs.exists(log):
        return None
    names = [f.getPath().getName() for f in fs.listStatus(log)]
    version = max((int(n.removesuffix(".json")) for n in names if n[0].isdigit()), default=None)
    if version is None:
        return None
    stored = json.loads(spark.read.text(f"{path}/{LOG}/{version:012d}.json", wholetext=True).first()[0])
    return Snapshot(path, version, T.StructType.fromJson(stored["schema"]), stored["partition_col"], tuple(stored["folders"]))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table at ``path``."""
    return latest_snapshot(spark, path).read(spark)


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file as a whole, unless there is one already; whether this call wrote it."""
    folder, name = path.rsplit("/", 1)
    ensure_folder(spark, folder)
    target, fs = _hadoop_path(spark, path)
    draft, _ = _hadoop_path(spark, f"{folder}/_draft-{name}-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(text.encode())
    out.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:  # unlike a plain rename, this never replaces a file
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except (Py4JJavaError, CapturedException):
        fs.delete(draft, False)
        if not fs.exists(target):
            raise
        return False
    return True


def _publish(spark: SparkSession, snapshot: Snapshot) -> Snapshot:
    """Make a version the current one, unless its number is taken."""
    text = json.dumps({"schema": snapshot.schema.jsonValue(), "partition_col": snapshot.partition_col, "folders": snapshot.folders})
    if not write_once(spark, f"{snapshot.path}/{LOG}/{snapshot.version:012d}.json", text):
        raise ConcurrentWrite(f"{snapshot.path}: version {snapshot.version} was published by another writer")
    return snapshot


def commit(spark: SparkSession, path: str, rows: DataFrame, partition_col: str, base: Snapshot | None,
           replaced: Iterable | None = ()) -> Snapshot:
    """Publish the version after ``base``: without the partitions ``replaced`` (None: any), and with ``rows`` added."""
    path, added = path.rstrip("/"), f"c={uuid.uuid4().hex[:16]}"
    rows.write.partitionBy(partition_col).parquet(f"{path}/{added}", compression="zstd")
    folder, fs = _hadoop_path(spark, f"{path}/{added}")
    new = sorted(f"{added}/{f.getPath().getName()}" for f in fs.listStatus(folder) if f.isDirectory())
    gone = {f"{partition_col}={NULL_FOLDER if value is None else value}" for value in replaced or ()}
    kept = [f for f in base.folders if f.split("/")[1] not in gone] if base and replaced is not None else []
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    try:
        return _publish(spark, Snapshot(path, base.version + 1 if base else 0, nullable, partition_col, (*kept, *new)))
    except ConcurrentWrite:
        _remove_own_staging(spark, f"{path}/{added}")
        raise


def replace_keys(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], partition_col: str,
                 recomputed: DataFrame | None = None, order: list[Column | str] | None = None) -> Snapshot:
    """Bring the table up to date with ``rows``, one per key, and return its current version.

    ``recomputed`` holds the keys that ``rows`` was computed for (default: those
    of ``rows``).  Stored rows of these keys that no longer occur are removed,
    others added or replaced; with ``order``, a stored row gives way only to a
    greater one.  Rows of ``rows`` whose keys aren't in ``recomputed`` must be
    new: they are added without a look at the table.  Nothing is written when
    nothing changes.  Only partitions that lose a row are rewritten.
    """
    base = latest_snapshot(spark, path)
    if base is None:
        return commit(spark, path, rows, partition_col, None)
    columns = base.schema.names
    staging = f"{base.path}/_staging-{uuid.uuid4().hex}"
    rows.select(*columns).write.parquet(f"{staging}/rows")
    rows = spark.read.schema(base.schema).parquet(f"{staging}/rows")
    affected = (rows if recomputed is None else recomputed).select(*keys).distinct()
    stored = base.read(spark)
    if partition_col in keys:
        stored = stored.where(in_partitions(partition_col, [r[0] for r in affected.select(partition_col).distinct().collect()]))
    side = lambda some, name: some.select(*keys, F.struct(*columns).alias(name), F.struct(*(order or keys)).alias(f"{name}_rank"))
    delta = side(stored.join(affected, keys, "left_semi"), "old").join(side(rows, "new"), keys, "full")
    delta = delta.where(~F.col("old").eqNullSafe(F.col("new")))
    if order:
        delta = delta.where(F.col("old").isNull() | (F.col("new_rank") > F.col("old_rank")))
    delta.select("old", "new").write.parquet(f"{staging}/delta")
    delta = spark.read.schema(delta.select("old", "new").schema).parquet(f"{staging}/delta")
    try:
        if delta.isEmpty():
            return base
        lost = delta.where("old IS NOT NULL")
        touched = [r[0] for r in lost.select(f"old.{partition_col}").distinct().collect()]
        kept = base.read(spark).where(in_partitions(partition_col, touched)).join(lost.select(*[f"old.{k}" for k in keys]), keys, "left_anti")
        added = delta.where("new IS NOT NULL").select("new.*")
        return commit(spark, path, kept.select(*columns).unionByName(added) if touched else added, partition_col, base, touched)
    finally:
        _remove_own_staging(spark, staging)


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, partition_col: str) -> Snapshot:
    """Publish a version in which the partitions that ``rows`` has hold its rows only."""
    base = latest_snapshot(spark, path)
    touched = [r[0] for r in rows.select(partition_col).distinct().collect()] if base else []
    return commit(spark, path, rows, partition_col, base, touched)


def fold_partitions(spark: SparkSession, path: str, max_folders: int = 16) -> Snapshot:
    """Rewrite partitions that many small changes have spread over more than ``max_folders`` folders."""
    base = latest_snapshot(spark, path)
    count = Counter(f.split("/")[1] for f in base.folders)
    crowded = {name for name, n in count.items() if n > max_folders}
    if not crowded:
        return base
    rows = base.read(spark, [f for f in base.folders if f.split("/")[1] in crowded])
    return commit(spark, path, rows, base.partition_col, base, [name.split("=", 1)[1] for name in crowded])


def partition_changes(spark: SparkSession, before: Snapshot | None, after: Snapshot, keys: list[str],
                      columns: list[str] | None = None) -> DataFrame:
    """(partition, rows_before, added, changed, removed, rows_after) between two versions of a table.

    Keys are followed within a partition: one that moves is removed from the old
    and added to the new.  ``columns`` are those whose changes count (default:
    all).  Folders that both versions share are only counted.
    """
    columns, part = columns or after.schema.names, after.partition_col
    old, new = set(before.folders) if before else set(), set(after.folders)
    by_key = list(dict.fromkeys([part, *keys]))
    side = lambda folders, name: after.read(spark, sorted(folders)).select(*by_key, F.struct(*columns).alias(name))
    pairs = side(old - new, "old").join(side(new - old, "new"), by_key, "full")
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    counts = pairs.groupBy(part).agg(
        F.count_if(had).alias("rows_before"), F.count_if(~had).alias("added"),
        F.count_if(had & has & (F.col("old") != F.col("new"))).alias("changed"),
        F.count_if(~has).alias("removed"), F.count_if(has).alias("rows_after"))
    zero, n = F.lit(0).cast("long"), F.count(F.lit(1))
    same = after.read(spark, sorted(old & new)).groupBy(part).agg(n.alias("rows_before")).select(
        part, "rows_before", zero.alias("added"), zero.alias("changed"), zero.alias("removed"), F.col("rows_before").alias("rows_after"))
    names = ["rows_before", "added", "changed", "removed", "rows_after"]
    return counts.unionByName(same).groupBy(part).agg(*[F.sum(c).alias(c) for c in names])


def erase_earlier_versions(spark: SparkSession, snapshot: Snapshot) -> None:
    """Overwrite the files that only earlier versions use; those versions can't be read afterwards."""
    log, fs = _hadoop_path(spark, f"{snapshot.path}/{LOG}")
    in_use = {f.split("/")[0] for f in snapshot.folders}
    earlier = set()
    for version in range(snapshot.version):
        stored = json.loads(spark.read.text(f"{snapshot.path}/{LOG}/{version:012d}.json", wholetext=True).first()[0])
        earlier |= {f.split("/")[0] for f in stored["folders"]}
    for folder in sorted(earlier - in_use):
        spark.createDataFrame([], snapshot.schema).write.mode("overwrite").parquet(f"{snapshot.path}/{folder}")
