"""Operators on small hand-built inputs: the documented edge cases of each rule."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from shopstream.operators import activity, applogs, cdc, orders, quality, sales

T = 1597744800000  # 2020-08-18 10:00:00 UTC


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "line_id long, received_ms long, body string")


# -- app logs -----------------------------------------------------------------


def test_routing_and_rejects(spark):
    # Made-up app bodies: every type spelling, a truncated body, plain text and a missing device.
    rows = [
        (1, T, '{"mid":"m1","type":"startup","ts":1}'),
        (2, T, '{"mid":"m1","type":"event","evid":"coupon"}'),
        (3, T, '{"mid":"m1","type":"Startup"}'),
        (4, T, '{"mid":"m1"}'),
        (5, T, '{"mid":"m1","type":"start'),
        (6, T, "uploadError&code=3"),
        (7, T, '{"uid":"9","type":"startup"}'),
        (8, T, '{"mid":"","type":"event"}'),
        (1, T, '{"mid":"m1","type":"startup","ts":1}'),
    ]
    lines = lines_df(spark, rows)
    assert sorted(r.line_id for r in applogs.startup_logs(lines).collect()) == [1]
    assert sorted(r.line_id for r in applogs.event_logs(lines).collect()) == [2, 3, 4]
    rejects = {r.line_id: r.reason for r in applogs.log_rejects(lines).collect()}
    assert rejects == {5: "not_json", 6: "not_json", 7: "no_mid", 8: "no_mid"}
    routed = {r.line_id: (r.topic, json.loads(r.stamped)["ts"]) for r in applogs.stamp_and_route(lines).collect()}
    assert routed == {1: ("start", T), 2: ("event", T), 3: ("event", T), 4: ("event", T), 7: ("start", T),
                      8: ("event", T)}


def test_values_are_text_as_sent(spark):
    # Made-up bodies: numbers and quoted numbers give the same text; spaces and case are kept.
    rows = [
        (1, T, '{"mid":"m1","uid":7,"type":"event","pgid":7,"npgid":"7","itemid":"0049","area":" BEI JING "}'),
        (2, T, '{"mid":"m1","uid":null,"type":"event","ts":"99"}'),
    ]
    ev = {r.line_id: r for r in applogs.event_logs(lines_df(spark, rows)).collect()}
    assert (ev[1].uid, ev[1].pgid, ev[1].npgid, ev[1].itemid, ev[1].area) == ("7", "7", "7", "0049", " BEI JING ")
    assert ev[2].uid is None and ev[2].ts == T


# -- daily active devices -----------------------------------------------------


def test_first_start_per_device_day(spark):
    hour = 3_600_000
    # One device at 10:00 and 11:00, and the next day at 00:00; ties on ts go to the smaller line id.
    rows = [
        (1, T + hour, '{"mid":"a","type":"startup","uid":"late"}'),
        (2, T, '{"mid":"a","type":"startup","uid":"first"}'),
        (3, T + 14 * hour, '{"mid":"a","type":"startup"}'),
        (5, T + 3 * hour, '{"mid":"b","type":"startup","uid":"x"}'),
        (4, T + 3 * hour, '{"mid":"b","type":"startup","uid":"y"}'),
    ]
    dau = activity.first_per_device_day(applogs.startup_logs(lines_df(spark, rows)))
    got = sorted((r.log_date, r.mid, r.log_hour, r.line_id) for r in dau.collect())
    assert got == [(dt.date(2020, 8, 18), "a", "10", 2), (dt.date(2020, 8, 18), "b", "13", 4),
                   (dt.date(2020, 8, 19), "a", "00", 3)]


def _brute_sessions(rows, gap):
    by_key = {}
    for key, ts, order in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(key, []).append((ts, order))
    out = set()
    for key, events in by_key.items():
        start = prev = None
        for ts, order in events:
            if prev is None or ts - prev > gap:
                start = ts
            out.add((key, order, start))
            prev = ts
    return out


def test_sessions_match_a_sequential_scan_for_any_bucket_size(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = rng.choice(["hot", "hot", "hot", "a", "b"])
        rows.append((key, rng.randrange(0, 6 * 3_600_000, rng.choice([1000, 60_000, 600_000])), i))
    df = spark.createDataFrame(rows, "mid string, ts long, line_id long")
    want = _brute_sessions(rows, 30 * 60_000)
    for bucket in (60_000, 3_600_000, 86_400_000):
        got = activity.assign_sessions(df, 30 * 60_000, bucket_ms=bucket)
        assert {(r.mid, r.line_id, r.session_start) for r in got.collect()} == want


def test_gap_of_exactly_the_limit_continues_a_session(spark):
    gap = 30 * 60_000
    rows = [("m", 0, 1), ("m", gap, 2), ("m", 2 * gap + 1, 3)]
    df = spark.createDataFrame(rows, "mid string, ts long, line_id long")
    got = sorted((r.line_id, r.session_start) for r in activity.assign_sessions(df, gap, bucket_ms=gap).collect())
    assert got == [(1, 0), (2, 0), (3, 2 * gap + 1)]


# -- coupon alerts ------------------------------------------------------------


def _final_plan(df):
    """The lines of the plan that ran, once the rows have been collected."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].split("\n")


def _shuffles(plan, keys):
    """Shuffles by ``keys`` that were written, without those read again."""
    return [x for x in plan if f"Exchange hashpartitioning({keys}#" in x and "ReusedExchange" not in x]


def _events(spark, rows):
    return spark.createDataFrame(rows, "line_id long, mid string, uid string, evid string, itemid string, ts long")


# -- change feed, orders and sales --------------------------------------------


def _entry(seq, table, event, rows, db="shopdb", etype="ROWDATA", arrival=None):
    arrival = arrival or dt.datetime(2026, 3, 2, 0, 0, 0)
    return (seq, arrival, db, table, etype, event,
            [{"after_columns": [{"name": k, "value": v} for k, v in r]} for r in rows])


CDC_SCHEMA = ("seq long, arrival_time timestamp, database string, table_name string, entry_type string, "
              "event_type string, rows array<struct<after_columns: array<struct<name: string, value: string>>>>")


def test_cdc_routing_rules(spark):
    entries = []
    seq = 0
    for table in ["order_info", "order_detail", "user_info"]:
        for event in ["INSERT", "UPDATE", "DELETE"]:
            seq += 1
            entries.append(_entry(seq, table, event, [[("id", str(seq))]] if event != "DELETE" else [[]]))
    entries.append(_entry(99, "order_info", "INSERT", [[("id", "x")]], db="ops_db"))
    entries.append(_entry(100, None, None, [], etype="TRANSACTIONBEGIN"))
    entries.append(_entry(1, "order_info", "INSERT", [[("id", "1")]]))
    routed = cdc.cdc_split(spark.createDataFrame(entries, CDC_SCHEMA)).collect()
    assert sorted((r.seq, r.topic) for r in routed) == [(1, "order"), (4, "order_detail"), (7, "user"), (8, "user")]


def test_repeated_column_name_keeps_last_value(spark):
    entry = _entry(1, "user_info", "INSERT", [[("id", "1"), ("gender", "F"), ("gender", None), ("x", "1"),
                                               (None, "dropped")]])
    after = cdc.cdc_split(spark.createDataFrame([entry], CDC_SCHEMA)).first().after
    assert after == {"id": "1", "gender": None, "x": "1"}


def test_latest_user_version_wins_whatever_the_arrival_order(spark):
    base = dt.datetime(2026, 3, 2)
    entries = [
        _entry(2, "user_info", "UPDATE", [[("id", "1"), ("user_level", "2")]], arrival=base),
        _entry(1, "user_info", "INSERT", [[("id", "1"), ("user_level", "1")]], arrival=base + dt.timedelta(minutes=5)),
        _entry(3, "user_info", "DELETE", [[("id", "1")]], arrival=base + dt.timedelta(minutes=6)),
    ]
    routed = cdc.cdc_split(spark.createDataFrame(entries, CDC_SCHEMA))
    users = sales.user_dimension(routed).collect()
    assert [(u.id, u.user_level, u.seq) for u in users] == [("1", "2", 2)]
    history = sorted((h.seq, h.next_seq, h.is_current) for h in sales.user_dimension_history(routed).collect())
    assert history == [(1, 2, False), (2, None, True)]


def test_join_bound_is_inclusive_either_way(spark):
    base = dt.datetime(2026, 3, 5, 10, 0, 0)
    order = _entry(1, "order_info", "INSERT", [[("id", "o1"), ("user_id", "u-unknown"), ("total_amount", "9.99"),
                                                 ("create_time", "2026-03-05 10:00:00"), ("consignee_tel", "12345")]],
                   arrival=base)
    lines = [
        _entry(10 + i, "order_detail", "INSERT", [[("id", f"l{off}"), ("order_id", "o1"), ("sku_id", "s"),
                                                   ("sku_name", "n"), ("order_price", "1.005"), ("sku_num", "2")]],
               arrival=base + dt.timedelta(seconds=off))
        for i, off in enumerate([-60, 0, 100, 101, -101])
    ]
    routed = cdc.cdc_split(spark.createDataFrame([order, *lines], CDC_SCHEMA))
    o, ln, u = orders.order_rows(routed), orders.order_line_rows(routed), sales.user_dimension(routed)
    got = sales.sale_details(o, ln, u, 100, "2026-03-09").collect()
    assert sorted(r.order_detail_id for r in got) == ["l-60", "l0", "l100"]
    first = got[0]
    assert first.user_age == 0 and first.user_gender is None and first.user_level is None
    assert str(first.sku_price) == "1.01"
    assert sales.sale_details(o, ln, u, None, "2026-03-09").count() == 5
    table = orders.order_table(o).first()
    assert table.consignee_tel == "123****2345"


# -- search -------------------------------------------------------------------


# -- feed quality -------------------------------------------------------------


def test_lag_blocks_match_a_running_maximum(spark):
    rng = random.Random(3)
    rows, newest, want = [], None, {}
    for line_id in range(1, 400):
        received = 1_000_000 + line_id * 1000 + rng.choice([0, 0, -5000, -20_000, 3_000_000])
        rows.append((line_id, received, "{}"))
        want[line_id] = max(0, newest - received) if newest is not None else 0
        newest = received if newest is None else max(newest, received)
    df = lines_df(spark, rows + rows[:20])
    got = {r.line_id: r.lag_ms for r in quality.log_lag(df, block_size=37).collect()}
    assert got == want


def test_order_amount_check_nulls(spark):
    o = spark.createDataFrame([("o1", dt.datetime(2026, 3, 5), None)], "id string, arrival_time timestamp, x string")
    o = o.select("id", F.lit("1.00").cast("decimal(18,2)").alias("total_amount"))
    ln = spark.createDataFrame([("l1", "o1", "0.50", 2), ("l2", "o1", None, 1)],
                               "id string, order_id string, p string, sku_num int")
    ln = ln.select("id", "order_id", F.col("p").cast("decimal(18,2)").alias("order_price"), "sku_num")
    r = orders.order_amount_check(o, ln).first()
    assert r.lines == 2 and r.line_total is None and r.diff is None and r.matches is None


def test_order_rejects(spark):
    rows = [
        _entry(1, "order_info", "INSERT", [[("id", "o1"), ("create_time", "2026-03-05 10:00:00"), ("total_amount", "")]]),
        _entry(2, "order_info", "INSERT", [[("id", "o2"), ("create_time", "2026-03-05T10:00:00")]]),
        _entry(3, "order_info", "INSERT", [[("province_id", "9"), ("create_time", "2026-03-05 10:00:00")]]),
        _entry(4, "order_info", "INSERT", [[("id", "o4"), ("create_time", None), ("total_amount", "n/a")]]),
    ]
    routed = cdc.cdc_split(spark.createDataFrame(rows, CDC_SCHEMA))
    kept = {r.id: r for r in orders.order_rows(routed).collect()}
    assert set(kept) == {"o1"} and kept["o1"].total_amount is None and kept["o1"].create_hour == "10"
    rejected = sorted((r.reject_reason, r.id) for r in orders.order_rejects(routed).collect())
    assert rejected == [("bad_create_time", "o2"), ("bad_create_time", "o4"), ("no_id", None)]
