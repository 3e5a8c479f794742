"""Table writers: keyed upserts are idempotent, keep the latest version and touch only their partitions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shopstream.plans import batch
from shopstream.schemas import RAW_TABLES
from shopstream.sources import upsert_partitioned

SCHEMA = "id string, v long, day date"
D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def stored(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("id", "v", "day").collect())


def test_upsert_keeps_latest_and_rerun_changes_nothing(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([("a", 1, D1), ("b", 5, D1), ("c", 1, D2)], SCHEMA)
    upsert_partitioned(spark, first, path, ["id"], "day", order=["v"])
    update = spark.createDataFrame([("a", 2, D1), ("b", 3, D1), ("a", 0, D1)], SCHEMA)
    upsert_partitioned(spark, update, path, ["id"], "day", order=["v"])
    want = [("a", 2, D1), ("b", 5, D1), ("c", 1, D2)]
    assert stored(spark, path) == want
    upsert_partitioned(spark, update, path, ["id"], "day", order=["v"])
    assert stored(spark, path) == want
    assert not os.listdir(f"{path}/_staging")


def test_upsert_without_order_lets_new_rows_win_and_leaves_other_days(spark, scratch):
    path = f"{scratch}/t"
    upsert_partitioned(spark, spark.createDataFrame([("a", 1, D1), ("c", 1, D2)], SCHEMA), path, ["id"], "day")
    day2_files = sorted(os.listdir(f"{path}/day=2026-03-02"))
    upsert_partitioned(spark, spark.createDataFrame([("a", 9, D1)], SCHEMA), path, ["id"], "day")
    assert stored(spark, path) == [("a", 9, D1), ("c", 1, D2)]
    assert sorted(os.listdir(f"{path}/day=2026-03-02")) == day2_files


def test_a_key_that_changes_its_partition_is_stored_once(spark, scratch):
    path = f"{scratch}/t"
    upsert_partitioned(spark, spark.createDataFrame([("a", 1, D1), ("b", 3, D2)], SCHEMA), path, ["id"], "day", order=["v"])
    update = spark.createDataFrame([("a", 2, D2), ("b", 1, D1)], SCHEMA)
    for _ in range(2):
        upsert_partitioned(spark, update, path, ["id"], "day", order=["v"])
        assert stored(spark, path) == [("a", 2, D2), ("b", 3, D2)]


def test_an_older_feed_does_not_replace_stored_orders(spark, scratch):
    def feed(name, *rows):
        """Invented change entries, each with one order: (seq, id, amount, create_time)."""
        entries = [(seq, dt.datetime(2026, 3, 1), "shopdb", "order_info", "ROWDATA", "INSERT",
                    [([("id", i), ("total_amount", amount), ("create_time", created)],)]) for seq, i, amount, created in rows]
        spark.createDataFrame(entries, RAW_TABLES["cdc_entries"]).write.parquet(f"{scratch}/{name}/cdc_entries.parquet")
        table = batch.order_table_build(spark, f"{scratch}/{name}", warehouse=f"{scratch}/warehouse")
        return sorted((r.id, str(r.total_amount), r.create_date) for r in table.collect())

    day1, day2 = "2026-03-01 10:00:00", "2026-03-02 10:00:00"
    assert feed("new", (5, "a", "5.00", day2), (6, "b", "6.00", day1)) == [("a", "5.00", D2), ("b", "6.00", D1)]
    assert feed("old", (1, "a", "1.00", day1), (2, "c", "2.00", day1)) == [("a", "5.00", D2), ("b", "6.00", D1), ("c", "2.00", D1)]
    assert feed("next", (7, "b", "6.00", "soon"), (8, "c", "3.00", day2)) == [("a", "5.00", D2), ("c", "3.00", D2)]


def test_build_jobs_rerun_into_the_same_table_unchanged(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    for job in (batch.dau_build, batch.order_table_build, batch.sale_detail_build, batch.coupon_alert_build):
        first = sorted(map(tuple, job(spark, data_dir, warehouse=scratch).collect()))
        again = sorted(map(tuple, job(spark, data_dir, warehouse=scratch).collect()))
        assert first == again and len(first) > 0


def test_rejects_are_kept_as_a_table(spark, data_root, scratch):
    batch.dau_build(spark, f"{data_root}/odd", warehouse=scratch)
    rejects = spark.read.parquet(f"{scratch}/log_rejects")
    assert rejects.count() > 0
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {"not_json", "no_mid"}
    assert rejects.where(F.col("body").isNull()).count() == 0


def test_tombstones_delete_keys_from_the_live_view(spark, scratch):
    from shopstream.sources import read_live, scan_table

    path = f"{scratch}/t"
    schema = "id string, v long, day date, _tombstone boolean"
    upsert_partitioned(spark, spark.createDataFrame([("a", 1, D1, False), ("b", 1, D1, False)], schema),
                       path, ["id"], "day")
    upsert_partitioned(spark, spark.createDataFrame([("a", 2, D1, True)], schema), path, ["id"], "day")
    assert sorted((r.id, r.v) for r in read_live(spark, path).collect()) == [("b", 1)]
    assert sorted(r.id for r in scan_table(spark, path).collect()) == ["a", "b"]


def test_versioned_table_reads_latest_and_compacts(spark, scratch):
    from shopstream.sources import append_version, compact_versions, read_versions

    path = f"{scratch}/v"
    schema = "id string, seq long, day date"
    append_version(spark.createDataFrame([("a", 1, D1), ("b", 1, D2)], schema), path, "day", 0)
    append_version(spark.createDataFrame([("a", 3, D1)], schema), path, "day", 1)
    append_version(spark.createDataFrame([("a", 2, D1), ("c", 1, D1)], schema), path, "day", 2)
    append_version(spark.createDataFrame([("a", 2, D1), ("c", 1, D1)], schema), path, "day", 2)
    want = [("a", 3, D1), ("b", 1, D2), ("c", 1, D1)]

    def view():
        return sorted((r.id, r.seq, r.day) for r in read_versions(spark, path, ["id"], ["seq"]).collect())

    assert view() == want
    compact_versions(spark, path, ["id"], ["seq"], "day", version=2)
    assert view() == want
    assert sorted(n for n in os.listdir(f"{path}/day=2026-03-01") if n.startswith("v=")) == ["v=2"]
    append_version(spark.createDataFrame([("b", 5, D2)], schema), path, "day", 3)
    assert view() == [("a", 3, D1), ("b", 5, D2), ("c", 1, D1)]
