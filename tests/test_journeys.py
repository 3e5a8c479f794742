"""Hand-made shops: touches credited with sales, funnels, baskets, order versions and rule windows."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

from shopstream.operators import journeys, orders

DAY = 86_400_000
NOON = 1_772_625_600_000  # 2026-03-04 12:00 UTC


def test_last_touch_before_the_order_gets_the_sale(spark):
    sold = spark.createDataFrame(
        [(str(i), "o", sku, Decimal("2.50"), 2, datetime(2026, 3, 4), i) for i, sku in enumerate(["now", "old", "gone", "tie", "after", None])],
        "id string, order_id string, sku_id string, order_price decimal(18,2), sku_num int, arrival_time timestamp, seq long")
    order = spark.createDataFrame([("o", "u", date(2026, 3, 4), "2026-03-04 12:00:00", "1", datetime(2026, 3, 4), 1)],
                                  "id string, user_id string, create_date date, create_time string, order_status string, arrival_time timestamp, seq long")
    events = spark.createDataFrame([
        (1, "m", "u", "addCart", "now", NOON), (2, "m", "u", "clickItem", "now", NOON - 1),
        (3, "m", "u", "coupon", "old", NOON - 7 * DAY), (4, "m", "u", "coupon", "gone", NOON - 7 * DAY - 1),
        (6, "m", "u", "addFavor", "tie", NOON - DAY), (5, "m", "u", "clickItem", "tie", NOON - DAY),
        (7, "m", "u", "clickItem", "after", NOON + 1), (8, "m", "v", "clickItem", "after", NOON - 1),
        (9, "m", "u", "addComment", "after", NOON - 1), (10, "m", "u", "clickItem", None, NOON - 1),
    ], "line_id long, mid string, uid string, evid string, itemid string, ts long")
    got = journeys.sale_attribution(sold, order, events).collect()
    assert {r.sku_id: r.touch_line_id for r in got} == {"now": 1, "old": 3, "gone": None, "tie": 6, "after": None, None: None}
    assert {r.amount for r in got} == {Decimal("5.00")}


def test_funnel_narrows(spark):
    day = date(2026, 3, 4)
    logs = spark.createDataFrame([
        (day, "a", "event", "clickItem"), (day, "a", "event", "addCart"), (day, "b", "event", "addCart"), (day, "c", "startup", None),
        (day, "d", "startup", "clickItem"), (day, None, "event", "clickItem"),
    ], "log_date date, uid string, kind string, evid string")
    order = spark.createDataFrame([("a", day), ("a", day), ("b", day), ("c", day)], "user_id string, create_date date")
    assert [tuple(r) for r in journeys.purchase_funnel_daily(logs, order).collect()] == [(day, 4, 1, 1, 1)]


def test_baskets_count_a_product_once(spark):
    lines = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", "a"), ("3", "c"), (None, "b"), ("2", None)],
                                  "order_id string, sku_id string")
    assert [tuple(r) for r in orders.items_bought_together(lines).collect()] == [("a", "b", 1, 2, 1, 1.5)]


def test_order_versions_count_in_feed_order(spark):
    seen = datetime(2026, 3, 4)
    rows = [(3, 1, seen, {"id": "a", "order_status": None}), (1, 1, seen, {"id": "a", "order_status": "1", "total_amount": "5"}),
            (2, 1, seen, {"id": "a", "order_status": "1"}), (3, 2, seen, {"id": "a", "order_status": None, "total_amount": "7.5"}),
            (4, 1, seen, {"id": None, "order_status": "9"})]
    [got] = orders.order_lifecycle(spark.createDataFrame(
        rows, "seq long, row_pos int, arrival_time timestamp, after map<string,string>")).collect()
    assert (got.versions, got.first_status, got.current_status, got.status_changes, got.total_amount) == (4, "1", None, 1, Decimal("7.50"))
