"""Spark session set-up and the shared working folder.

Jobs that write tables, stream checkpoints or cut lineage need a folder every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; we read it from the session and never fall back to a
machine-local folder there.  Only a local-mode session without the setting gets
a fresh temporary folder, which is what tests and single-machine runs want.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "shopstream",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join splitting and partition
    coalescing, and no web UI.  ``shuffle_partitions`` should be sized so one
    shuffle partition stays around 128-256 MB at the target data volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Target about 128 MB per post-shuffle partition; scans split at 256 MB.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def recommended_shuffle_partitions(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> int:
    """Initial shuffle partitions for an input: one per ``partition_bytes``, at least two per core.

    Adaptive execution then coalesces small partitions and splits skewed ones,
    so this is an upper bound that keeps every shuffle partition within executor
    memory at the largest expected input (e.g. 100 TB at 256 MB gives ~400k).
    """
    return max(2 * total_cores, math.ceil(input_bytes / partition_bytes))


@contextmanager
def shuffle_partitions(spark: SparkSession, number: int | None) -> Iterator[None]:
    """Give what starts inside ``number`` shuffle partitions (None: the session's).

    A stream takes the number over when it is started for the first time and
    keeps it in its checkpoint.  Each of its micro-batches reads and writes the
    state of every partition, rows or not, so a small feed is served faster by few.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    if number:
        spark.conf.set("spark.sql.shuffle.partitions", number)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and staging files.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without it gets a new temporary folder; a cluster session
    without it is an error, because executors cannot share a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local_dir = tempfile.mkdtemp(prefix="shopstream-")
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/shopstream/{label}-{uuid.uuid4().hex[:12]}"
