"""Feed quality: redelivered rows and late log lines.

These reports size the de-duplication and lateness settings of the streaming
jobs from the data itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import utc_date_of_ms


def redelivery_summary(df: DataFrame, id_col: str, source: str) -> DataFrame:
    """One row for a feed: raw rows, distinct ids, ids seen more than once, extra rows."""
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies"))
    return per_id.agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("copies") > 1).alias("repeated_ids"),
    ).select(
        F.lit(source).alias("source"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        "distinct_ids",
        "repeated_ids",
        (F.coalesce("rows", F.lit(0).cast("long")) - F.col("distinct_ids")).alias("extra_rows"),
    )


def duplicate_delivery_report(app_log_lines: DataFrame, cdc_entries: DataFrame) -> DataFrame:
    """Redelivered rows in both raw feeds (log lines by line_id, change entries by seq)."""
    return redelivery_summary(app_log_lines, "line_id", "app_log_lines").unionByName(
        redelivery_summary(cdc_entries, "seq", "cdc_entries")
    )


def log_lag(lines: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Per distinct line: how far it arrives behind the newest earlier line (0 if not behind).

    ``lag = max(received_ms of lines with smaller line_id) - received_ms``.  The
    running maximum is computed in blocks of ``block_size`` line ids: a window
    inside each block, seeded with the maximum of all earlier blocks, which comes
    from a small per-block summary.  No task sees more than one block.
    """
    distinct = lines.select("line_id", "received_ms").dropDuplicates(["line_id"])
    blocked = distinct.withColumn("_block", F.floor(F.col("line_id") / F.lit(block_size)))
    block_max = blocked.groupBy("_block").agg(F.max("received_ms").alias("_bmax"))
    earlier = block_max.select(
        "_block",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    w = Window.partitionBy("_block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    local_prior = F.max("received_ms").over(w)
    with_local = blocked.withColumn("_local", local_prior).join(earlier, "_block", "inner")
    newest_before = F.greatest(F.col("_local"), F.col("_prior"))
    lag = F.greatest(F.coalesce(newest_before - F.col("received_ms"), F.lit(0)), F.lit(0))
    return with_local.select("line_id", "received_ms", lag.cast("long").alias("lag_ms"))


def late_log_report(lines: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Per UTC receive date: lines, lines over 10 s and over 1 h late, and the largest lag."""
    lags = log_lag(lines, block_size)
    return lags.groupBy(utc_date_of_ms("received_ms").alias("log_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lag_ms") > 10_000).alias("late_10s"),
        F.count_if(F.col("lag_ms") > 3_600_000).alias("late_1h"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
