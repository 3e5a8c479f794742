"""Graph, sketch and learned queries against brute-force answers, error bounds and held-out data."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.operators import activity, applogs, graphs, sketches
from shopstream.plans import batch
from shopstream.schemas import RAW_TABLES


def _union_find_clusters(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uid, mid in edges:
        a, b = find(("u", uid)), find(("m", mid))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        uids = sorted(n[1] for n in nodes if n[0] == "u")
        devices = sum(1 for n in nodes if n[0] == "m")
        for u in uids:
            out[u] = (uids[0], len(uids), devices)
    return out


def test_clusters_match_union_find(spark, data_root):
    lines = batch._lines(spark, f"{data_root}/odd")
    logs = applogs.all_logs(lines)
    edges = [tuple(r) for r in graphs.account_device_edges(logs).collect()]
    got = {r.uid: (r.cluster_id, r.cluster_accounts, r.cluster_devices)
           for r in graphs.account_device_clusters(logs).collect()}
    assert got == _union_find_clusters(edges)


def test_clusters_of_a_long_chain(spark):
    # A made-up chain u00 - d0 - u01 - d1 - ... and a separate pair.
    rows = [(f"u{i:02d}", f"d{i}") for i in range(40)] + [(f"u{i + 1:02d}", f"d{i}") for i in range(40)]
    rows += [("x1", "dx")]
    logs = spark.createDataFrame(rows, "uid string, mid string")
    got = {r.uid: (r.cluster_id, r.cluster_accounts, r.cluster_devices)
           for r in graphs.account_device_clusters(logs).collect()}
    assert got["u40"] == ("u00", 41, 40) and got["x1"] == ("x1", 1, 1)


def test_page_rank_matches_dense_power_iteration(spark):
    # Made-up moves; page "4" has no moves out and "5" is only a destination.
    moves = [("1", "2", 3), ("2", "1", 1), ("2", "3", 1), ("3", "1", 2), ("1", "4", 1), ("3", "5", 1)]
    df = spark.createDataFrame(moves, "pgid string, npgid string, transitions long")
    got = {r.page: r.rank for r in graphs.page_rank(df).collect()}
    pages = sorted({p for m in moves for p in m[:2]})
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for s, d, t in moves:
        w[idx[s], idx[d]] += t
    out = w.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(500):
        flow = np.array([(r[i] * w[i] / out[i]) if out[i] else np.zeros(n) for i in range(n)]).sum(axis=0)
        dangling = sum(r[i] for i in range(n) if not out[i])
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for p in pages:
        assert got[p] == pytest.approx(r[idx[p]], abs=1e-9)


def test_sketches_stay_within_their_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    startups = batch._startups(spark, data_dir)
    exact = {r.log_date: r.n for r in startups.groupBy("log_date").agg(F.count_distinct("mid").alias("n")).collect()}
    for r in sketches.approx_dau_daily(startups).collect():
        assert abs(r.devices_estimate - exact[r.log_date]) <= 0.05 * exact[r.log_date]

    orders_table = batch._order_table(spark, data_dir)
    amounts = defaultdict(list)
    for r in orders_table.where(F.col("total_amount").isNotNull()).select("create_date", "total_amount").collect():
        amounts[r.create_date].append(float(r.total_amount))
    for r in sketches.approx_order_amount_quantiles(orders_table).collect():
        values = sorted(amounts[r.create_date])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1

    events = batch._events(spark, data_dir)
    clicks = events.where((F.col("evid") == "clickItem") & F.col("itemid").isNotNull())
    per_item = {(r.log_date, r.itemid): r.c for r in clicks.groupBy("log_date", "itemid").agg(F.count("*").alias("c")).collect()}
    per_day = defaultdict(int)
    for (d, _), c in per_item.items():
        per_day[d] += c
    got = {(r.log_date, r.itemid): r.est_clicks for r in sketches.approx_top_items(events).collect()}
    for (d, item), c in per_item.items():
        if c >= 0.01 * per_day[d]:
            assert (d, item) in got
    for (d, item), est in got.items():
        assert per_item[(d, item)] >= 0.005 * per_day[d]
        assert abs(est - per_item[(d, item)]) <= 0.005 * per_day[d]


def test_distinct_buyer_estimates(spark, data_root):
    df = batch.approx_distinct_buyers_per_sku(spark, f"{data_root}/sf0.01")
    routed = batch._routed(spark, f"{data_root}/sf0.01")
    from shopstream.operators import orders

    joined = orders.lines_with_orders(orders.order_line_rows(routed), orders.order_rows(routed))
    exact = {r.sku_id: r.n for r in joined.groupBy("sku_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in df.collect():
        assert abs(r.buyers_estimate - exact[r.sku_id]) <= 0.05 * exact[r.sku_id]


def test_models_without_rows(spark, scratch):
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    for job in (batch.abuse_device_classifier, batch.device_activity_forecast, batch.user_segments, batch.item_recommendations):
        assert job(spark, scratch).count() == 0


def test_device_sessions_reference(spark, data_root):
    lines = batch._lines(spark, f"{data_root}/sf0.001")
    sessions = activity.device_sessions(applogs.all_logs(lines))
    assert sessions.where(F.col("session_end") < F.col("session_start")).count() == 0
