"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with 1% relative
standard deviation; quantiles use the Greenwald-Khanna summary behind
``percentile_approx`` with rank error at most 1/accuracy.  Both merge partial
sketches across tasks, so memory per group is fixed whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_dau_daily(startups: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct active devices per day."""
    return startups.groupBy("log_date").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("devices_estimate")
    )


def approx_order_amount_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order count and estimated median, 90th and 99th percentile of amount per day."""
    amounts = orders.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("create_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "create_date", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_items(events: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Each day's products with about ``min_share`` of the day's item clicks or more, with their estimated clicks.

    A frequent-items sketch of at most ``tracked`` products per day counts the
    clicks; its error is far below half of ``min_share`` of the day's clicks.
    """
    clicks = events.where((F.col("evid") == "clickItem") & F.col("itemid").isNotNull())
    top = F.expr(f"approx_top_k(itemid, {int(1 / min_share) + 1}, {tracked})")
    per_day = clicks.groupBy("log_date").agg(F.count(F.lit(1)).alias("_clicks"), top.alias("_top"))
    return (
        per_day.select("log_date", "_clicks", F.explode("_top").alias("_t"))
        .where(F.col("_t.count") >= F.col("_clicks") * F.lit(min_share))
        .select("log_date", F.col("_t.item").alias("itemid"), F.col("_t.count").alias("est_clicks"))
    )


def approx_distinct_buyers_per_sku(lines_with_orders: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct buyers of every product over the whole period.

    The sketch keeps single hashes while they are few, so small products are
    practically exact; large ones have a standard error below 1%.
    """
    sketch = F.hll_sketch_agg("user_id", log2_buckets)
    return lines_with_orders.groupBy("sku_id").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("buyers_estimate")
    )
