"""Orders and order lines: typed rows from routed changes, the masked order table, order reports.

Orders come from the ``order`` topic and lines from ``order_detail``.  When an
id occurs in several routed rows, the row with the largest ``(seq, row_pos)``
wins, whatever the arrival order.  Money is DECIMAL(18,2) and sums are exact
DECIMAL(38,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import (
    exact_sum,
    hour_of_datetime_text,
    mask_phone,
    parse_utc_datetime,
    to_amount,
    to_count,
    utc_date_of_datetime_text,
)
from shopstream.sources.sinks import latest_per_key

ORDER_ROW_COLUMNS = [
    "id", "province_id", "consignee", "consignee_tel", "order_status", "payment_way", "user_id",
    "total_amount", "create_time", "event_time", "create_date", "create_hour", "arrival_time", "seq",
]
ORDER_TABLE_COLUMNS = [
    "id", "user_id", "province_id", "order_status", "payment_way", "consignee_tel", "total_amount",
    "create_time", "create_date", "create_hour",
]
LINE_ROW_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "arrival_time", "seq"]


def _latest_by_id(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.where(F.col("id").isNotNull()), ["id"], ["seq", "row_pos"])


def parse_orders(routed: DataFrame) -> DataFrame:
    """Every routed order row, typed, with ``row_pos`` kept (no de-duplication)."""
    a = F.col("after")
    create_time = a["create_time"]
    return routed.where(F.col("topic") == "order").select(
        a["id"].alias("id"),
        a["province_id"].alias("province_id"),
        a["consignee"].alias("consignee"),
        a["consignee_tel"].alias("consignee_tel"),
        a["order_status"].alias("order_status"),
        a["payment_way"].alias("payment_way"),
        a["user_id"].alias("user_id"),
        to_amount(a["total_amount"]).alias("total_amount"),
        create_time.alias("create_time"),
        parse_utc_datetime(create_time).alias("event_time"),
        utc_date_of_datetime_text(create_time).alias("create_date"),
        hour_of_datetime_text(create_time).alias("create_hour"),
        "arrival_time",
        "seq",
        "row_pos",
    )


def order_rows_with_rejects(routed: DataFrame) -> DataFrame:
    """Latest row per order id, plus ``reject_reason`` for rows that cannot be stored.

    Rows without an id are rejected (``no_id``); the winning row of an id is
    rejected when its create_time is unreadable (``bad_create_time``).
    """
    parsed = parse_orders(routed)
    no_id = parsed.where(F.col("id").isNull()).withColumn("reject_reason", F.lit("no_id"))
    latest = _latest_by_id(parsed).withColumn(
        "reject_reason", F.when(F.col("event_time").isNull(), F.lit("bad_create_time"))
    )
    return latest.unionByName(no_id)


def order_rows(routed: DataFrame) -> DataFrame:
    """Typed orders, one per id, with creation date and hour (readable create_time only)."""
    return order_rows_with_rejects(routed).where(F.col("reject_reason").isNull()).select(*ORDER_ROW_COLUMNS)


def order_rejects(routed: DataFrame) -> DataFrame:
    """Order rows without an id or with an unreadable create_time."""
    return order_rows_with_rejects(routed).where(F.col("reject_reason").isNotNull()).select(
        "reject_reason", *ORDER_ROW_COLUMNS
    )


def latest_order_lines(routed: DataFrame) -> DataFrame:
    """Per line id the row with the largest (seq, row_pos), typed, with that position."""
    a = F.col("after")
    parsed = routed.where(F.col("topic") == "order_detail").select(
        a["id"].alias("id"),
        a["order_id"].alias("order_id"),
        a["sku_id"].alias("sku_id"),
        a["sku_name"].alias("sku_name"),
        to_amount(a["order_price"]).alias("order_price"),
        to_count(a["sku_num"]).alias("sku_num"),
        "arrival_time",
        "seq",
        "row_pos",
    )
    return _latest_by_id(parsed)


def order_line_rows(routed: DataFrame) -> DataFrame:
    """Typed order lines, one per id; lines whose order never appears are kept."""
    return latest_order_lines(routed).select(*LINE_ROW_COLUMNS)


def order_table(orders: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The stored order table: one row per id with the phone masked and no recipient name.

    ``carry`` names extra columns of ``orders`` kept in the result.
    """
    return orders.select(
        "id", "user_id", "province_id", "order_status", "payment_way",
        mask_phone("consignee_tel").alias("consignee_tel"),
        "total_amount", "create_time", "create_date", "create_hour", *(carry or []),
    )


# -- reports over the order table ---------------------------------------------


def gmv_daily_series(orders: DataFrame) -> DataFrame:
    """Orders, exact order amount and orders without an amount per creation day."""
    return orders.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("total_amount").alias("gmv"),
        F.count_if(F.col("total_amount").isNull()).alias("orders_without_amount"),
    )


def gmv_by_province_daily(orders: DataFrame) -> DataFrame:
    """Orders, exact amount and distinct buyers per creation day and province."""
    return orders.groupBy("create_date", "province_id").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("total_amount").alias("gmv"),
        F.count_distinct("user_id").alias("buyers"),
    )


def order_status_daily(orders: DataFrame) -> DataFrame:
    """Orders and exact amount per creation day, order status and payment way."""
    return orders.groupBy("create_date", "order_status", "payment_way").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("total_amount").alias("gmv"),
    )


def repeat_buyer_daily(orders: DataFrame) -> DataFrame:
    """Buyers per day and how many had already ordered on an earlier day.

    Works on distinct (buyer, day) pairs, so a heavy buyer contributes one row
    per day rather than one per order.  A day whose orders all lack a buyer
    has zero buyers.
    """
    buyer_days = orders.select("user_id", "create_date").distinct()
    first = F.min("create_date").over(Window.partitionBy("user_id"))
    flagged = buyer_days.withColumn("is_repeat", F.col("user_id").isNotNull() & (F.col("create_date") > first))
    return flagged.groupBy("create_date").agg(
        F.count("user_id").alias("buyers"),
        F.count_if("is_repeat").alias("repeat_buyers"),
        F.count_if(F.col("user_id").isNotNull() & ~F.col("is_repeat")).alias("new_buyers"),
    )


def user_purchase_summary(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per buyer: orders, exact amount, first and last order time, active days, known user."""
    per_user = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("total_amount").alias("gmv"),
        F.min(parse_utc_datetime("create_time")).alias("first_order"),
        F.max(parse_utc_datetime("create_time")).alias("last_order"),
        F.count_distinct("create_date").cast("int").alias("active_days"),
    )
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("known_user")).distinct()
    return per_user.join(known, "user_id", "left").select(
        "user_id", "orders", "gmv", "first_order", "last_order", "active_days",
        F.coalesce("known_user", F.lit(False)).alias("known_user"),
    )


def order_line_pairing(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order id or line order id, labelled matched, order_only or line_only."""
    line_counts = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id"))
        .agg(F.count_distinct("id").alias("n_lines"))
    )
    order_ids = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("has_order"))
    paired = order_ids.join(line_counts, "order_id", "full_outer")
    has_order = F.coalesce("has_order", F.lit(False))
    n_lines = F.coalesce("n_lines", F.lit(0)).cast("long")
    status = (
        F.when(has_order & (n_lines > 0), F.lit("matched"))
        .when(has_order, F.lit("order_only"))
        .otherwise(F.lit("line_only"))
    )
    return paired.select("order_id", has_order.alias("has_order"), n_lines.alias("n_lines"), status.alias("match_status"))


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines joined to their orders on order id, with no time bound."""
    o = orders.select(
        F.col("id").alias("order_id"), "user_id", "create_date", "create_time", "order_status",
        F.col("arrival_time").alias("order_arrival_time"), F.col("seq").alias("order_seq"),
    )
    return lines.join(o, "order_id", "inner")


def order_amount_check(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's stated total against the sum of its lines' price times quantity."""
    line_value = F.col("order_price") * F.col("sku_num")
    per_order = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_value).cast("decimal(38,2)").alias("_sum"),
        F.count_if(F.col("order_price").isNull() | F.col("sku_num").isNull()).alias("_missing"),
    )
    o = orders.select(F.col("id").alias("order_id"), "total_amount")
    joined = per_order.join(o, "order_id", "inner")
    line_total = F.when(F.col("_missing") == 0, F.col("_sum"))
    diff = (F.col("total_amount").cast("decimal(38,2)") - line_total).cast("decimal(38,2)")
    return joined.select(
        "order_id",
        "lines",
        line_total.alias("line_total"),
        "total_amount",
        diff.alias("diff"),
        (diff == F.lit(0)).alias("matches"),
    )


def sku_sales_daily(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, units, exact revenue, distinct orders and a name per product per order day."""
    joined = lines_with_orders(lines, orders)
    value = F.when(
        F.col("order_price").isNotNull() & F.col("sku_num").isNotNull(),
        F.col("order_price") * F.col("sku_num"),
    )
    return joined.groupBy("create_date", "sku_id").agg(
        F.min("sku_name").alias("sku_name"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sku_num").cast("long").alias("units"),
        F.sum(value).cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def top_skus_by_revenue(sku_daily: DataFrame, k: int = 10) -> DataFrame:
    """Each order day's ``k`` products with the highest revenue (nulls last, ties by sku_id)."""
    w = Window.partitionBy("create_date").orderBy(F.col("revenue").desc_nulls_last(), F.col("sku_id").asc())
    ranked = sku_daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("create_date", F.col("rank").cast("int").alias("rank"), "sku_id", "sku_name", "revenue", "units")


def line_arrival_delay(orders: DataFrame, lines: DataFrame, bound_s: int = 100) -> DataFrame:
    """How far lines arrive before or after their orders, in buckets around ``bound_s``."""
    o = orders.select(F.col("id").alias("order_id"), F.col("arrival_time").alias("order_arrival"))
    joined = lines.join(o, "order_id", "left")
    delay = (F.unix_micros("arrival_time") - F.unix_micros("order_arrival")) / F.lit(1_000_000.0)
    bucket = (
        F.when(F.col("order_arrival").isNull(), F.lit("no_order"))
        .when(delay < -bound_s, F.lit("early"))
        .when(delay > bound_s, F.lit("late"))
        .otherwise(F.lit("within"))
    )
    return joined.select(bucket.alias("bucket"), F.abs(delay).alias("abs_delay")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("abs_delay").cast("double").alias("max_abs_delay_s"),
    )


def order_lifecycle(versions: DataFrame) -> DataFrame:
    """Every order's first and current status, number of status changes and current values.

    ``versions`` are routed rows with all changes of orders
    (:data:`shopstream.operators.cdc.ORDER_VERSIONS`).  They count in feed order,
    whatever their arrival.  Rows without an id are left out; a null status is a
    status of its own.
    """
    a = F.col("after")
    position = F.struct("seq", "row_pos")
    rows = versions.where(a["id"].isNotNull()).select(
        a["id"].alias("id"), "seq", "row_pos", "arrival_time",
        *[a[c].alias(c) for c in ("order_status", "user_id", "create_time", "total_amount")],
    )
    in_order = Window.partitionBy("id").orderBy("seq", "row_pos")
    before = F.lag(F.struct("order_status")).over(in_order)
    rows = rows.withColumn("_changed", before.isNotNull() & ~before["order_status"].eqNullSafe(F.col("order_status")))
    kept = F.struct("order_status", "user_id", "create_time", "total_amount", "arrival_time")
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("_changed").alias("status_changes"),
        F.min_by(kept, position).alias("_first"),
        F.max_by(kept, position).alias("_last"),
    ).select(
        "id", "_last.user_id", "_last.create_time", "versions",
        F.col("_first.order_status").alias("first_status"), F.col("_last.order_status").alias("current_status"),
        "status_changes", to_amount(F.col("_last.total_amount")).alias("total_amount"),
        F.col("_first.arrival_time").alias("first_arrival"), F.col("_last.arrival_time").alias("last_arrival"),
    )


def items_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products found in the same order, and how much more often than chance (``lift``).

    A basket holds the different products of one order id; lines without an
    order id or product are left out.
    """
    baskets = lines.where(F.col("order_id").isNotNull() & F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct()
    product = lambda side: baskets.select("order_id", F.col("sku_id").alias(f"sku_{side}"))
    pairs = product("a").join(product("b"), "order_id").where(F.col("sku_a") < F.col("sku_b")).groupBy("sku_a", "sku_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    per_product = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        pairs = pairs.join(per_product.select(F.col("sku_id").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}")), f"sku_{side}")
    together, orders_a, orders_b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    n_baskets = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    return pairs.select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
                        (together * n_baskets / (orders_a * orders_b)).alias("lift"))
