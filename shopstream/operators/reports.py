"""Dashboard reports: one day's headline figures, hour-by-hour comparisons, hourly maps.

All reports are small aggregates over the stored tables.  They filter on the
partition columns (log_date, create_date), so a report reads one or two daily
partitions, not the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import exact_sum

DEFAULT_DATE = "2026-03-05"

# Headline figure ids and their display names: active devices, new devices, order amount.
TOTAL_NAMES = {
    "dau": "日活跃数",
    "new_mid": "新增设备",
    "order_amount": "订单总额",
}

HOURS = [f"{h:02d}" for h in range(24)]


def daily_totals(dau: DataFrame, first_seen: DataFrame, orders: DataFrame, date: str = DEFAULT_DATE) -> DataFrame:
    """Three rows (id, name, value): active devices, new devices and order amount of ``date``."""
    day = F.to_date(F.lit(date))
    dau_v = dau.where(F.col("log_date") == day).agg(F.count(F.lit(1)).cast("double").alias("value"))
    new_v = first_seen.where(F.col("first_date") == day).agg(F.count(F.lit(1)).cast("double").alias("value"))
    amt_v = orders.where(F.col("create_date") == day).agg(exact_sum("total_amount").cast("double").alias("value"))

    def labelled(df: DataFrame, key: str) -> DataFrame:
        return df.select(F.lit(key).alias("id"), F.lit(TOTAL_NAMES[key]).alias("name"), "value")

    return labelled(dau_v, "dau").unionByName(labelled(new_v, "new_mid")).unionByName(labelled(amt_v, "order_amount"))


def _hour_grid(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(h,) for h in HOURS], "hour string")


def hourly_comparison(rows: DataFrame, date_col: str, hour_col: str, value: Column, date: str = DEFAULT_DATE) -> DataFrame:
    """24 rows: ``value`` aggregated per hour on ``date`` (today) and the day before (yesterday).

    ``value`` is an aggregate expression; both days come from one scan of the
    two partitions.  Hours without rows, or without a value, give 0.
    """
    day = F.to_date(F.lit(date))
    prev = F.date_sub(day, 1)
    two_days = rows.where((F.col(date_col) == day) | (F.col(date_col) == prev))
    per_hour = two_days.groupBy(F.col(hour_col).alias("hour"), F.col(date_col).alias("_d")).agg(value.alias("_v"))
    pivot = per_hour.groupBy("hour").agg(
        F.max(F.when(F.col("_d") == day, F.col("_v"))).alias("_today"),
        F.max(F.when(F.col("_d") == prev, F.col("_v"))).alias("_yesterday"),
    )
    grid = _hour_grid(rows.sparkSession)
    out = grid.join(pivot, "hour", "left")

    filled = lambda v: F.coalesce(F.col(v).cast("double"), F.lit(0.0))
    return out.select("hour", filled("_today").alias("today"), filled("_yesterday").alias("yesterday"))


def hourly_dau_comparison(dau: DataFrame, date: str = DEFAULT_DATE) -> DataFrame:
    """Active devices by hour of first start-up: a day against the day before."""
    return hourly_comparison(dau, "log_date", "log_hour", F.count(F.lit(1)), date)


def hourly_new_device_comparison(first_seen: DataFrame, date: str = DEFAULT_DATE) -> DataFrame:
    """Newly seen devices by hour of their first start-up: a day against the day before."""
    return hourly_comparison(first_seen, "first_date", "first_hour", F.count(F.lit(1)), date)


def hourly_gmv_comparison(orders: DataFrame, date: str = DEFAULT_DATE) -> DataFrame:
    """Order amount by creation hour: a day against the day before (exact sums as doubles)."""
    return hourly_comparison(orders, "create_date", "create_hour", exact_sum("total_amount"), date)


def hourly_series_map(dau: DataFrame, first_seen: DataFrame, orders: DataFrame) -> DataFrame:
    """Per metric and day, a sparse map from two-digit hour to value (hours without rows absent)."""
    dau_h = dau.groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour")).agg(
        F.count(F.lit(1)).cast("double").alias("value")
    ).withColumn("metric", F.lit("dau"))
    new_h = first_seen.groupBy(F.col("first_date").alias("day"), F.col("first_hour").alias("hour")).agg(
        F.count(F.lit(1)).cast("double").alias("value")
    ).withColumn("metric", F.lit("new_mid"))
    amt_h = orders.groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour")).agg(
        exact_sum("total_amount").cast("double").alias("value")
    ).withColumn("metric", F.lit("order_amount"))
    hourly = dau_h.unionByName(new_h).unionByName(amt_h)
    return hourly.groupBy("metric", "day").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", "value")))).alias("series")
    )


def dashboard_responses(dau: DataFrame, first_seen: DataFrame, orders: DataFrame) -> DataFrame:
    """The dashboard's answers for every day as JSON text: (path, id, day, response).

    ``realtime-total`` lists the day's headline figures; ``realtime-hours`` holds,
    for one figure, its value by hour on the day and on the day before.  Counts
    are whole numbers, amounts have two decimals, and what is null is left out.
    """
    one = F.count(F.lit(1))
    hourly = lambda rows, metric, day, hour, value: rows.where(F.col(day).isNotNull()).groupBy(
        F.lit(metric).alias("id"), F.col(day).alias("day"), F.col(hour).alias("hour")).agg(value.cast("decimal(38,2)").alias("value"))
    parts = (hourly(dau, "dau", "log_date", "log_hour", one)
             .unionByName(hourly(first_seen, "new_mid", "first_date", "first_hour", one))
             .unionByName(hourly(orders, "order_amount", "create_date", "create_hour", exact_sum("total_amount"))))
    plain = lambda value: F.when(F.col("id") == "order_amount", value.cast("string")).otherwise(value.cast("long").cast("string"))
    pair = F.concat(F.lit('"'), "hour", F.lit('":'), plain(F.col("value")))  # null if the value is
    series = parts.groupBy("id", "day").agg(
        F.concat(F.lit("{"), F.array_join(F.array_sort(F.collect_list(pair)), ","), F.lit("}")).alias("series"),
        plain(F.sum("value")).alias("total"))

    metrics = F.array(*[F.struct(F.lit(key).alias("id"), F.lit(name).alias("name")) for key, name in TOTAL_NAMES.items()])
    days = parts.where(F.col("id") != "new_mid").select("day").distinct()
    grid = days.select("day", F.posexplode(metrics).alias("place", "metric")).select("day", "place", "metric.*")
    today = grid.join(series, ["id", "day"], "left")
    before = series.select("id", F.date_add("day", 1).alias("day"), F.col("series").alias("before"))
    hours = today.join(before, ["id", "day"], "left").select(
        F.lit("realtime-hours").alias("path"), "id", "day",
        F.concat(F.lit('{"today":'), F.coalesce("series", F.lit("{}")), F.lit(',"yesterday":'), F.coalesce("before", F.lit("{}")), F.lit("}")).alias("response"))
    total = F.coalesce("total", F.when(F.col("id") != "order_amount", F.lit("0")))
    item = F.concat(F.lit('{"id":"'), "id", F.lit('","name":"'), "name", F.lit('"'), F.coalesce(F.concat(F.lit(',"value":'), total), F.lit("")), F.lit("}"))
    totals = today.groupBy("day").agg(F.array_sort(F.collect_list(F.struct("place", item.alias("item")))).alias("items")).select(
        F.lit("realtime-total").alias("path"), F.lit("").alias("id"), "day",
        F.concat(F.lit("["), F.array_join("items.item", ","), F.lit("]")).alias("response"))
    return totals.unionByName(hours)


def hourly_metric_comparison(dau: DataFrame, first_seen: DataFrame, orders: DataFrame, metric: str,
                             date: str = DEFAULT_DATE) -> DataFrame:
    """The hourly comparison of one dashboard metric: ``dau``, ``new_mid`` or ``order_amount``."""
    if metric == "dau":
        return hourly_dau_comparison(dau, date)
    if metric == "new_mid":
        return hourly_new_device_comparison(first_seen, date)
    if metric == "order_amount":
        return hourly_gmv_comparison(orders, date)
    raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(TOTAL_NAMES)}")
