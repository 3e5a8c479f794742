"""Snapshot tables: what changes, what stays, and what happens when two write at once."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from shopstream.sources import snapshots
from shopstream.sources.snapshots import latest_snapshot, partition_changes, read_snapshot, replace_keys

D1, D2, D3 = (dt.date(2026, 3, d) for d in (1, 2, 3))
SCHEMA = "id string, v long, day date"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_rows_are_added_replaced_moved_and_removed(spark, scratch):
    path = f"{scratch}/t"
    first = replace_keys(spark, path, frame(spark, ("a", 1, D1), ("b", 1, D1), ("c", 1, D2), ("n", 1, None)), ["id"], "day")
    ids = spark.createDataFrame([("a",), ("b",), ("c",), ("x",)], "id string")
    second = replace_keys(spark, path, frame(spark, ("a", 1, D1), ("b", 2, D3), ("x", 7, D2)), ["id"], "day", recomputed=ids)
    assert rows_of(read_snapshot(spark, path)) == rows_of(frame(spark, ("a", 1, D1), ("b", 2, D3), ("x", 7, D2), ("n", 1, None)))
    assert rows_of(first.read(spark)) == rows_of(frame(spark, ("a", 1, D1), ("b", 1, D1), ("c", 1, D2), ("n", 1, None)))
    assert [f for f in first.folders if f in second.folders] == [f for f in first.folders if "DEFAULT" in f]
    assert rows_of(partition_changes(spark, first, second, ["id"])) == sorted(
        [(D1, 2, 0, 0, 1, 1), (D2, 1, 1, 0, 1, 1), (D3, 0, 1, 0, 0, 1), (None, 1, 0, 0, 0, 1)], key=str)


def test_order_and_unchanged_rows(spark, scratch):
    path = f"{scratch}/t"
    replace_keys(spark, path, frame(spark, ("a", 5, D1), ("b", 5, D1)), ["id"], "day", order=["v"])
    older = replace_keys(spark, path, frame(spark, ("a", 4, D2), ("b", 5, D1)), ["id"], "day", order=["v"])
    assert older.version == 0
    replace_keys(spark, path, frame(spark, ("a", 6, D2)), ["id"], "day", order=["v"])
    assert rows_of(read_snapshot(spark, path)) == [("a", 6, D2), ("b", 5, D1)]


def test_an_empty_table_can_be_stored_and_read(spark, scratch):
    assert replace_keys(spark, f"{scratch}/t", frame(spark), ["id"], "day").read(spark).count() == 0
    assert replace_keys(spark, f"{scratch}/t", frame(spark, ("a", 1, D1)), ["id"], "day").read(spark).count() == 1
    assert latest_snapshot(spark, f"{scratch}/none") is None


def test_the_second_of_two_writers_is_refused(spark, scratch):
    path = f"{scratch}/t"
    base = replace_keys(spark, path, frame(spark, ("a", 1, D1)), ["id"], "day")
    snapshots.commit(spark, path, frame(spark, ("b", 1, D2)), "day", base)
    folders = set(os.listdir(path))
    with pytest.raises(snapshots.ConcurrentWrite):
        snapshots.commit(spark, path, frame(spark, ("c", 1, D2)), "day", base)
    assert rows_of(read_snapshot(spark, path)) == [("a", 1, D1), ("b", 1, D2)]
    assert set(os.listdir(path)) == folders


def test_a_crash_before_publishing_leaves_the_old_table(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    replace_keys(spark, path, frame(spark, ("a", 1, D1)), ["id"], "day")

    def crash(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(snapshots, "_publish", crash)
        replace_keys(spark, path, frame(spark, ("a", 2, D1), ("b", 1, D2)), ["id"], "day")
    assert rows_of(read_snapshot(spark, path)) == [("a", 1, D1)]
    replace_keys(spark, path, frame(spark, ("a", 2, D1), ("b", 1, D2)), ["id"], "day")
    assert rows_of(read_snapshot(spark, path)) == [("a", 2, D1), ("b", 1, D2)]


def test_folding_keeps_the_rows(spark, scratch):
    path = f"{scratch}/t"
    for v in range(4):
        replace_keys(spark, path, frame(spark, (f"k{v}", v, D1), *([("n", 0, None)] if v == 0 else [])), ["id"], "day")
    before = read_snapshot(spark, path)
    folded = snapshots.fold_partitions(spark, path, max_folders=3)
    assert len(folded.folders) == 2 and rows_of(folded.read(spark)) == rows_of(before)
    assert snapshots.fold_partitions(spark, path, max_folders=3).version == folded.version
