"""Stored tables after several deliveries equal tables built from all of them at once."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from shopstream.operators import reports
from shopstream.plans import batch
from shopstream.schemas import RAW_TABLES
from shopstream.sources import read_table
from shopstream.sources.snapshots import latest_snapshot

START = datetime(2026, 3, 2, 10)
START_MS = 1_772_445_600_000
BUILDS = [batch.dau_build, batch.coupon_alert_build, batch.order_table_build, batch.sale_detail_build, batch.user_dimension_build]


def rows_of(df):
    return sorted(map(str, df.collect()))


def feed(spark, path, logs=(), changes=()):
    """Write invented raw feeds: logs as (line_id, second, fields), changes as (seq, second, table, fields)."""
    lines = [(i, START_MS + 1000 * s, json.dumps({"mid": "m", **f})) for i, s, f in logs]
    entries = [(seq, START + timedelta(seconds=s), "shopdb", table, "ROWDATA", "INSERT", [([(k, v) for k, v in f.items()],)])
               for seq, s, table, f in changes]
    spark.createDataFrame(lines, RAW_TABLES["app_log_lines"]).write.parquet(f"{path}/app_log_lines.parquet")
    spark.createDataFrame(entries, RAW_TABLES["cdc_entries"]).write.parquet(f"{path}/cdc_entries.parquet")
    return path


def claims(first_id, second, *uids):
    return [(first_id + i, second, {"uid": u, "evid": "coupon", "itemid": "i"}) for i, u in enumerate(uids)]


def sale(seq, second, line, order, price, created="2026-03-02 10:00:00"):
    return [(seq, second, "order_info", {"id": order, "user_id": "u", "create_time": created}),
            (seq + 1, second, "order_detail", {"id": line, "order_id": order, "order_price": price})]


def test_builds_of_nothing_are_empty_tables(spark, scratch):
    nothing = feed(spark, f"{scratch}/none")
    for build in (*BUILDS, batch.log_ingest, batch.cdc_split, batch.sale_detail_backfill):
        for _ in range(2):
            assert build(spark, nothing, warehouse=f"{scratch}/{build.__name__}").count() == 0


def test_a_late_click_withdraws_a_stored_alert(spark, scratch):
    root = f"{scratch}/w"
    first = feed(spark, f"{scratch}/a", [*claims(1, 0, "a", "b", "c"), *claims(10, 640, "a", "b", "c")])
    assert batch.coupon_alert_build(spark, first, warehouse=root).count() == 3  # one a minute; the second burst reaches into the next
    late = feed(spark, f"{scratch}/b", [(20, 1, {"uid": "a", "evid": "clickItem"})])
    got = batch.coupon_alert_build(spark, late, warehouse=root)
    both = batch.coupon_alert_build(spark, feed(spark, f"{scratch}/ab", [
        *claims(1, 0, "a", "b", "c"), *claims(10, 640, "a", "b", "c"), (20, 1, {"uid": "a", "evid": "clickItem"})]))
    assert rows_of(got) == rows_of(both) and got.count() < 3


def test_sales_follow_the_latest_rows_whatever_the_order_of_deliveries(spark, scratch):
    root = f"{scratch}/w"
    prices = lambda df: sorted((r.order_detail_id, str(r.sku_price), r.user_level) for r in df.collect())
    build = lambda name, *changes: prices(batch.sale_detail_build(spark, feed(spark, f"{scratch}/{name}", changes=changes), warehouse=root))
    assert build("a", *sale(10, 0, "l1", "o1", "9.00"), *sale(12, 0, "l2", "o2", "3.00")) == [("l1", "9.00", None), ("l2", "3.00", None)]
    assert build("older", *sale(1, 0, "l1", "o1", "5.00")) == [("l1", "9.00", None), ("l2", "3.00", None)]
    assert build("user", (20, 0, "user_info", {"id": "u", "user_level": "2"})) == [("l1", "9.00", "2"), ("l2", "3.00", "2")]
    assert build("rejected", (30, 0, "order_info", {"id": "o1", "user_id": "u", "create_time": "soon"})) == [("l2", "3.00", "2")]
    assert build("too late", (31, 500, "order_info", {"id": "o2", "user_id": "u", "create_time": "2026-03-02 10:00:00"})) == []


def test_a_new_day_reads_no_stored_devices(spark, scratch):
    """Only days with a possible repeat are read: the stored day's files are gone, and a new day is stored all the same."""
    root = f"{scratch}/w"
    batch.dau_build(spark, feed(spark, f"{scratch}/a", [(1, 0, {"type": "startup"})]), warehouse=root)
    stored = latest_snapshot(spark, f"{root}/dau")
    spark.createDataFrame([], stored.schema).write.mode("overwrite").parquet(f"{root}/dau/{stored.folders[0]}")
    got = batch.dau_build(spark, feed(spark, f"{scratch}/b", [(2, 86_400, {"type": "startup"}), (3, 86_401, {"type": "startup"})]), warehouse=root)
    assert [r.line_id for r in got.collect()] == [2]


def test_a_larger_feed_is_read_and_shuffled_by_more_tasks(spark, scratch, monkeypatch):
    session, few = spark.newSession(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    feed(session, scratch, logs=[(1, 0, {"type": "startup"})])
    names = ["spark.sql.files.minPartitionNum", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
    read_table(session, scratch, "app_log_lines")
    assert [session.conf.get(n, None) for n in names] == [None, None]
    monkeypatch.setattr("shopstream.sources.tables.TASK_BYTES", 1)
    read_table(session, scratch, "app_log_lines")
    grown = [int(session.conf.get(n)) for n in names]
    assert min(grown) > few
    monkeypatch.undo()
    read_table(session, scratch, "app_log_lines")
    assert [int(session.conf.get(n)) for n in names] == grown


def test_a_feed_that_compresses_well_is_divided_by_its_rows(spark, scratch, monkeypatch):
    session = spark.newSession()
    feed(session, scratch, logs=[(i, 0, {"type": "startup"}) for i in range(100)])
    monkeypatch.setattr("shopstream.sources.tables.TASK_ROWS", 1)
    monkeypatch.setattr("shopstream.sources.tables.COUNTED_BYTES", 1)
    read_table(session, scratch, "app_log_lines")
    assert session.conf.get("spark.sql.files.minPartitionNum") == "100"


@pytest.mark.parametrize("named, kept", [("128m", f"{16 << 20}b"), ("8m", "8m")])
def test_a_larger_feed_is_not_merged_into_large_partitions(spark, scratch, monkeypatch, named, kept):
    session, size = spark.newSession(), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(size, named)
    feed(session, scratch, logs=[(1, 0, {"type": "startup"})])
    monkeypatch.setattr("shopstream.sources.tables.TASK_BYTES", 1)
    read_table(session, scratch, "app_log_lines")
    assert session.conf.get(size) == kept


def test_dashboard_answers_parse_each_feed_once(spark, scratch, monkeypatch):
    kept, answers = [], reports.dashboard_responses

    def noted(dau, first_seen, orders):
        kept.extend([dau.is_cached, orders.is_cached])
        return answers(dau, first_seen, orders)

    monkeypatch.setattr(reports, "dashboard_responses", noted)
    data = feed(spark, scratch, logs=[(1, 0, {"type": "startup"})], changes=sale(1, 0, "l", "o", "1.00"))
    published = batch.dashboard_responses(spark, data, f"{scratch}/warehouse")
    assert published.select("day").distinct().count() == 1
    assert kept == [True, True]
