"""Hand-made feeds in which later rows correct earlier ones, and text that is almost readable."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from shopstream.functions import is_json_object, parse_utc_datetime
from shopstream.operators import applogs, orders
from shopstream.streaming import jobs

ONCE = {"availableNow": True}


def order(seq, order_id, amount, created):
    after = {"id": order_id, "user_id": "u", "total_amount": amount, "create_time": created, "consignee_tel": "13800001111"}
    return seq, 1, datetime(2026, 3, 2), json.dumps(after)


#: Invented orders: a corrected amount, a later unreadable time, a changed date, and an old row that arrives last.
BATCHES = [
    [order(1, "a", "5.00", "2026-03-02 10:00:05"), order(2, "b", "7.00", "2026-03-02 10:00:09"), order(3, "c", "1.00", "2026-03-02 10:00:10")],
    [order(5, "a", "20.00", "2026-03-02 10:00:05"), order(6, "b", "7.00", "soon"), order(7, "c", "1.00", "2026-03-03 11:30:00")],
    [order(4, "a", "9.00", "2026-03-02 10:00:05")],
]


def run_stream(spark, scratch, start):
    """Feed the batches one by one, stopping and restarting the job in between."""
    schema = "seq long, row_pos int, arrival_time timestamp, value string"
    for rows in BATCHES:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        start(spark.readStream.schema(schema).parquet(f"{scratch}/feed")).awaitTermination()


def test_order_stream_follows_corrections(spark, scratch):
    run_stream(spark, scratch, lambda feed: jobs.start_order_table(
        feed, f"{scratch}/orders", f"{scratch}/rejects", f"{scratch}/checkpoint", trigger=ONCE))
    got = {r.id: (r.total_amount, r.create_date) for r in jobs.read_order_table(spark, f"{scratch}/orders").collect()}
    assert got == {"a": (Decimal("20.00"), date(2026, 3, 2)), "c": (Decimal("1.00"), date(2026, 3, 3))}


def test_live_amounts_follow_corrections(spark, scratch):
    run_stream(spark, scratch, lambda feed: jobs.start_live_gmv_by_minute(
        feed, f"{scratch}/minutes", f"{scratch}/checkpoint", trigger=ONCE))
    rows = jobs.read_live_gmv_by_minute(spark, f"{scratch}/minutes").select(
        F.date_format("window_start", "dd HH:mm"), "orders", "gmv").collect()
    assert sorted(map(tuple, rows)) == [("02 10:00", 1, Decimal("20.00")), ("03 11:30", 1, Decimal("1.00"))]


def test_sales_of_replaced_rows_are_left_out(spark, scratch):
    """Invented feed: order a is replaced after the join bound, b by an unreadable row, line 3 by one for another order."""
    def record(seq, minute, **after):
        return seq, 1, datetime(2026, 3, 2, 10, minute), json.dumps(after)

    made = "2026-03-02 10:00:00"
    batches = [
        ([record(1, 0, id="a", create_time=made), record(2, 0, id="b", create_time=made), record(3, 0, id="c", create_time=made)],
         [record(4, 0, id="1", order_id="a"), record(5, 0, id="2", order_id="b"), record(6, 0, id="3", order_id="c"),
          record(7, 0, id="4", order_id="c")]),
        ([record(8, 9, id="a", create_time=made), record(9, 1, id="b", create_time="soon")], [record(10, 1, id="3", order_id="x")]),
    ]
    schema = "seq long, row_pos int, arrival_time timestamp, value string"
    for rows in batches:
        for name, records in zip(("orders", "lines"), rows):
            spark.createDataFrame(records, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        feed = lambda name: spark.readStream.schema(schema).parquet(f"{scratch}/{name}")
        jobs.start_sale_details(feed("orders"), feed("lines"), f"{scratch}/users", f"{scratch}/sales",
                                f"{scratch}/checkpoint", trigger=ONCE).awaitTermination()
    assert [r.order_detail_id for r in jobs.read_sale_details(spark, f"{scratch}/sales").collect()] == ["4"]


def test_only_complete_objects_are_json(spark):
    good = ['{"mid":"a"}', " {} ", '{"mid":{"x":[1]}}']
    bad = ['{"mid":"a"} more', '{"mid":"a"}{"mid":"b"}', '{"mid":"a"},{"mid":"b"}', "{'mid':'a'}", '[{"mid":"a"}]', "5", "null", "", None, '{"mid"',
           '{"mid":"a"}]', '{"mid":"a"}] more', '{"mid":"a"}],[{}']
    texts = spark.createDataFrame([(t,) for t in good + bad], "body string")
    assert [r[0] for r in texts.select(is_json_object("body")).collect()] == [True] * len(good) + [False] * len(bad)
    lines = texts.select(F.monotonically_increasing_id().alias("line_id"), F.lit(0).cast("long").alias("received_ms"), "body")
    assert applogs.stamp_and_route(lines).count() == len(good)


def test_numbers_become_plain_decimals_and_text_stays(spark):
    """Bodies made up for the test: how an app may write a number, and text that looks like one."""
    want = {'1e10': "10000000000", '0.00001': "0.00001", '7.5': "7.5", '12345678.25': "12345678.25", '-2.5e-9': "-0.0000000025", '42': "42",
            '1.5e30': "1500000000000000000000000000000", '"1.0E10"': "1.0E10", '"BIKE"': "BIKE", 'null': None}
    rows = [(i, 0, f'{{"mid":"m","uid":{sent},"area":"E1"}}') for i, sent in enumerate(want)]
    logs = applogs.event_logs(spark.createDataFrame(rows, "line_id long, received_ms long, body string"))
    assert [(r.uid, r.area) for r in logs.orderBy("line_id").collect()] == [(text, "E1") for text in want.values()]


def test_seconds_end_at_59(spark):
    texts = spark.createDataFrame([("2026-03-02 10:59:59",), ("2026-03-02 10:59:60",)], "t string")
    assert [r[0] is None for r in texts.select(parse_utc_datetime("t")).collect()] == [False, True]


def test_a_day_without_known_buyers_is_reported(spark):
    rows = [("u", date(2026, 3, 2)), ("u", date(2026, 3, 3)), ("v", date(2026, 3, 3)), (None, date(2026, 3, 4))]
    got = orders.repeat_buyer_daily(spark.createDataFrame(rows, "user_id string, create_date date"))
    assert sorted((r.create_date.day, r.buyers, r.repeat_buyers, r.new_buyers) for r in got.collect()) == [
        (2, 1, 0, 1), (3, 2, 1, 1), (4, 0, 0, 0)]
