"""Users and sale details: the user dimension, its history, and the wide sale table.

A sale detail is one order line joined to its order and enriched with the
buyer's gender, level and age.  The live job joins a line to its order only when
they arrive within a time bound of each other (either may come first); a
backfill switches the bound off.

The user lookup is a left join on ``user_id``.  One buyer can place a large
share of all orders, so the join relies on adaptive execution: it becomes a
broadcast join when the measured dimension is small, and a skewed sort-merge
partition is split otherwise.  Nothing is broadcast without Spark measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import exact_sum, whole_years_365
from shopstream.sources.sinks import latest_per_key

USER_COLUMNS = ["id", "login_name", "user_level", "birthday", "gender", "seq"]
SALE_COLUMNS = [
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
    "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt",
]
HISTORY_COLUMNS = [
    "id", "seq", "row_pos", "login_name", "user_level", "birthday", "gender", "next_seq", "is_current",
]

DEFAULT_AS_OF = "2026-03-09"
DEFAULT_TOLERANCE_S = 100


def user_changes(routed: DataFrame) -> DataFrame:
    """Every routed user row (inserts and updates) with its change position."""
    a = F.col("after")
    return routed.where(F.col("topic") == "user").select(
        a["id"].alias("id"),
        a["login_name"].alias("login_name"),
        a["user_level"].alias("user_level"),
        a["birthday"].alias("birthday"),
        a["gender"].alias("gender"),
        "seq",
        "row_pos",
    ).where(F.col("id").isNotNull())


def latest_users(routed: DataFrame) -> DataFrame:
    """Per user the row with the largest (seq, row_pos), with that position; deletes ignored."""
    return latest_per_key(user_changes(routed), ["id"], ["seq", "row_pos"])


def user_dimension(routed: DataFrame) -> DataFrame:
    """Current user dimension, one row per id."""
    return latest_users(routed).select(*USER_COLUMNS)


def user_dimension_history(routed: DataFrame) -> DataFrame:
    """Every version of every user, with the seq of the next version and a current flag."""
    versions = user_changes(routed).dropDuplicates(["id", "seq", "row_pos"])
    w = Window.partitionBy("id").orderBy("seq", "row_pos")
    nxt = F.lead("seq").over(w)
    return versions.select(
        "id", "seq", "row_pos", "login_name", "user_level", "birthday", "gender",
        nxt.alias("next_seq"),
    ).withColumn("is_current", F.col("next_seq").isNull()).select(*HISTORY_COLUMNS)


def join_lines_to_orders(orders: DataFrame, lines: DataFrame, tolerance_s: int | None = DEFAULT_TOLERANCE_S) -> DataFrame:
    """Pair each line with its order; with a tolerance, only when arrivals are within it.

    The bound is inclusive either way.  Unmatched lines and orders give nothing.
    """
    o = orders.select(
        F.col("id").alias("o_id"), "order_status", "create_time", "user_id",
        F.col("create_date").alias("dt"), F.col("arrival_time").alias("o_arrival"),
    )
    l = lines.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
        F.col("order_price").alias("sku_price"), F.col("arrival_time").alias("l_arrival"),
    )
    cond = l["order_id"] == o["o_id"]
    if tolerance_s is not None:
        bound = F.expr(f"INTERVAL {int(tolerance_s)} SECONDS")
        cond = cond & (l["l_arrival"] >= o["o_arrival"] - bound) & (l["l_arrival"] <= o["o_arrival"] + bound)
    return l.join(o, cond, "inner")


def enrich_with_users(pairs: DataFrame, users: DataFrame, as_of: str = DEFAULT_AS_OF,
                      carry: list[str] | None = None) -> DataFrame:
    """Add buyer gender, level and age (whole 365-day periods to ``as_of``); unknown buyers get age 0.

    ``carry`` names extra columns of ``pairs`` kept in the result.
    """
    u = users.select(
        F.col("id").alias("user_id"),
        F.col("gender").alias("user_gender"),
        "user_level",
        whole_years_365("birthday", as_of).alias("_age"),
    )
    joined = pairs.join(u, "user_id", "left")
    return joined.select(
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
        "user_gender",
        F.coalesce("_age", F.lit(0)).cast("int").alias("user_age"),
        "user_level", "sku_price", "sku_name", "dt", *(carry or []),
    )


def sale_details(
    orders: DataFrame,
    lines: DataFrame,
    users: DataFrame,
    tolerance_s: int | None = DEFAULT_TOLERANCE_S,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """The wide sale table: lines joined to orders (within ``tolerance_s``) and buyers."""
    return enrich_with_users(join_lines_to_orders(orders, lines, tolerance_s), users, as_of)


# -- breakdowns over the sale table ------------------------------------------

# Age band labels of the sales dashboard: under 25, 25 to 29, 30 and over.
AGE_BAND_UNDER_25 = "25岁以下"
AGE_BAND_25_TO_29 = "25-30岁"
AGE_BAND_30_PLUS = "30岁以上"


def age_band(age_col: str = "user_age"):
    age = F.col(age_col)
    return (
        F.when(age < 25, F.lit(AGE_BAND_UNDER_25))
        .when(age < 30, F.lit(AGE_BAND_25_TO_29))
        .otherwise(F.lit(AGE_BAND_30_PLUS))
    )


def sales_by_age_gender(sales: DataFrame) -> DataFrame:
    """Lines and exact amount per day, age band and gender (unknown buyers fall under 25)."""
    return sales.groupBy("dt", age_band().alias("age_band"), "user_gender").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("sku_price").alias("amount"),
    )


def sales_by_user_level(sales: DataFrame) -> DataFrame:
    """Lines, distinct buyers and exact amount per day and user level."""
    return sales.groupBy("dt", "user_level").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("user_id").alias("buyers"),
        exact_sum("sku_price").alias("amount"),
    )
