"""From app use to orders: which action led to a sale, and how far active accounts get in a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import parse_utc_datetime, timestamp_to_ms
from shopstream.operators.alerts import CLAIM, CLICK
from shopstream.operators.orders import lines_with_orders

ADD_TO_CART = "addCart"
TOUCHES = [CLICK, ADD_TO_CART, "addFavor", CLAIM]
DAY_MS = 86_400_000
BUCKET_MS = 600_000


def sale_attribution(lines: DataFrame, orders: DataFrame, events: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Each ordered line with the buyer's last touch of that product before the order.

    A touch is a click, cart, favourite or coupon claim by the order's account
    on the line's product, at most ``lookback_days`` before the order (ties: the
    larger line id); without one its columns are null.

    Touches and sales of an account and product form one timeline, cut into
    10-minute buckets so that no task sorts a whole busy timeline.  The last
    touch comes from the sale's own bucket, else from a summary of earlier ones.
    """
    sold = lines_with_orders(lines, orders).select(
        "user_id", "sku_id", timestamp_to_ms(parse_utc_datetime("create_time")).alias("_at"),
        F.col("id").alias("order_detail_id"), "order_id",
        (F.col("order_price") * F.col("sku_num")).cast("decimal(38,2)").alias("amount"),
    )
    touches = events.where(F.col("evid").isin(TOUCHES) & F.col("uid").isNotNull() & F.col("itemid").isNotNull()).select(
        F.col("uid").alias("user_id"), F.col("itemid").alias("sku_id"), F.col("ts").alias("_at"),
        F.struct("ts", "line_id", "evid", "mid").alias("_touch"),
    )
    timeline = sold.unionByName(touches, allowMissingColumns=True).withColumn("_bucket", F.floor(F.col("_at") / BUCKET_MS))
    pair = ["user_id", "sku_id"]
    # The default frame ends with the rows of the same instant, so a touch at the very time of the order counts.
    until_now = Window.partitionBy(*pair, "_bucket").orderBy("_at")
    sales = timeline.withColumn("_near", F.max("_touch").over(until_now)).where(F.col("order_detail_id").isNotNull())
    before = Window.partitionBy(*pair).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = timeline.groupBy(*pair, "_bucket").agg(F.max("_touch").alias("_last")).select(
        *pair, "_bucket", F.max("_last").over(before).alias("_earlier"))
    touch = F.coalesce("_near", "_earlier")
    found = sales.join(earlier, [*pair, "_bucket"], "left").withColumn(
        "_touch", F.when(touch["ts"] >= F.col("_at") - lookback_days * DAY_MS, touch))
    return found.select(
        "order_detail_id", "order_id", "user_id", "sku_id", "amount",
        *[F.col(f"_touch.{c}").alias(f"touch_{c}") for c in ("line_id", "evid", "mid", "ts")],
    )


def purchase_funnel_daily(logs: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day: accounts with any log, those that click a product, of these those that fill a cart, then order.

    The order of actions within the day does not matter, nor do device and product.
    """
    did = lambda action: F.bool_or((F.col("kind") == "event") & (F.col("evid") == F.lit(action)))
    accounts = logs.where(F.col("uid").isNotNull()).groupBy("log_date", "uid").agg(
        did(CLICK).alias("_clicked"), did(ADD_TO_CART).alias("_carted"))
    buyers = orders.where(F.col("user_id").isNotNull()).select(
        F.col("create_date").alias("log_date"), F.col("user_id").alias("uid"), F.lit(True).alias("_ordered")).distinct()
    clicked, carted, ordered = F.col("_clicked"), F.col("_carted"), F.col("_ordered")
    return accounts.join(buyers, ["log_date", "uid"], "left").groupBy("log_date").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(clicked).alias("clicked"),
        F.count_if(clicked & carted).alias("carted"),
        F.count_if(clicked & carted & ordered).alias("ordered"),
    )
