"""Device activity: daily active devices, new devices, retention, profiles, sessions, actions.

Per-device work never sorts one device's whole history in one task: a kiosk
device can send a tenth of all lines.  Aggregations use hash aggregation with a
partial (map-side) step, distinct counts pre-aggregate on (group, value), and
sessionisation splits each device's timeline into fixed time buckets and
stitches sessions across bucket edges from a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import utc_date_of_ms, utc_hour_of_ms
from shopstream.operators.applogs import STARTUP_COLUMNS

# -- daily active devices -----------------------------------------------------


def first_per_device_day(startups: DataFrame) -> DataFrame:
    """The daily-active-device table: each device's first start-up of each UTC day.

    One row per (log_date, mid): the whole start-up with the smallest ts, ties
    to the smallest line_id.  Input order does not matter.
    """
    row = F.struct(*[F.col(c) for c in STARTUP_COLUMNS])
    return (
        startups.groupBy("log_date", "mid")
        .agg(F.min_by(row, F.struct("ts", "line_id")).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in STARTUP_COLUMNS])
    )


def first_start_per_hour(startups: DataFrame) -> DataFrame:
    """The earliest start-up of every (day, hour), whatever the device."""
    row = F.struct("line_id", "mid", "uid", "ts")
    return (
        startups.groupBy("log_date", "log_hour")
        .agg(F.min_by(row, F.struct("ts", "line_id")).alias("_r"))
        .select("log_date", "log_hour", "_r.line_id", "_r.mid", "_r.uid", "_r.ts")
    )


def first_seen_devices(startups: DataFrame) -> DataFrame:
    """Each device's earliest start-up over the whole input: first_ts, first_date, first_hour."""
    return (
        startups.groupBy("mid")
        .agg(F.min("ts").alias("first_ts"))
        .select("mid", "first_ts", utc_date_of_ms("first_ts").alias("first_date"), utc_hour_of_ms("first_ts").alias("first_hour"))
    )


def dau_daily_series(startups: DataFrame) -> DataFrame:
    """Active, new and returning devices for every day with a start-up."""
    dau = startups.select("log_date", "mid").distinct().groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))
    new = first_seen_devices(startups).groupBy(F.col("first_date").alias("log_date")).agg(
        F.count(F.lit(1)).alias("new_devices")
    )
    joined = dau.join(new, "log_date", "left")
    new_devices = F.coalesce("new_devices", F.lit(0)).cast("long")
    return joined.select("log_date", "dau", new_devices.alias("new_devices"), (F.col("dau") - new_devices).alias("returning"))


def device_retention(startups: DataFrame, max_day: int = 6) -> DataFrame:
    """Devices returning on each of the ``max_day`` days after their first start-up.

    One shuffle groups each device's distinct active days (bounded by the number
    of days, not by the device's traffic); cohort offsets are computed from that
    set and counted per (cohort, day).  Rows run from day 0 to ``max_day`` where
    the day is not after the last log date.
    """
    per_device = startups.groupBy("mid").agg(F.array_sort(F.collect_set("log_date")).alias("days"))
    cohort = F.element_at("days", 1)
    offsets = F.filter(
        F.transform("days", lambda d: F.datediff(d, cohort)),
        lambda n: n <= max_day,
    )
    hits = per_device.select(cohort.alias("cohort_date"), F.explode(offsets).alias("day_n"))
    counts = hits.groupBy("cohort_date", "day_n").agg(F.count(F.lit(1)).alias("devices"))
    sizes = counts.where(F.col("day_n") == 0).select("cohort_date", F.col("devices").alias("cohort_size"))

    days = startups.select("log_date").distinct()
    last_day = days.select("log_date", F.max("log_date").over(Window.partitionBy()).alias("last_date"))
    grid = (
        sizes.join(last_day, sizes["cohort_date"] == last_day["log_date"], "inner")
        .select("cohort_date", "cohort_size", "last_date", F.explode(F.sequence(F.lit(0), F.lit(max_day))).alias("day_n"))
        .where(F.date_add("cohort_date", F.col("day_n")) <= F.col("last_date"))
    )
    out = grid.join(counts, ["cohort_date", "day_n"], "left")
    devices = F.coalesce("devices", F.lit(0)).cast("long")
    return out.select(
        "cohort_date",
        F.col("day_n").cast("int").alias("day_n"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        devices.alias("devices"),
        (devices / F.col("cohort_size")).cast("double").alias("rate"),
    )


def device_activity_profile(logs: DataFrame) -> DataFrame:
    """Per device over the whole log: first/last ts, active days, start-ups, events, accounts."""
    return logs.groupBy("mid").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("log_date").cast("int").alias("active_days"),
        F.count_if(F.col("kind") == "startup").alias("startups"),
        F.count_if(F.col("kind") == "event").alias("events"),
        F.count_distinct("uid").alias("accounts"),
    )


def shared_device_accounts(logs: DataFrame, min_accounts: int = 5) -> DataFrame:
    """Devices used by at least ``min_accounts`` accounts in one day."""
    is_claim = (F.col("kind") == "event") & (F.col("evid") == "coupon")
    per_day = logs.groupBy("log_date", "mid").agg(
        F.count_distinct("uid").alias("accounts"),
        F.count(F.lit(1)).alias("logs"),
        F.count_if(is_claim).alias("coupon_claims"),
    )
    return per_day.where(F.col("accounts") >= min_accounts)


# -- user actions -------------------------------------------------------------


def action_daily_counts(events: DataFrame) -> DataFrame:
    """Events, distinct devices and distinct accounts per day and action."""
    return events.where(F.col("evid").isNotNull()).groupBy("log_date", "evid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("uid").alias("accounts"),
    )


def item_clicks_daily(events: DataFrame) -> DataFrame:
    """Clicks and distinct clicking devices per day and product."""
    clicks = events.where((F.col("evid") == "clickItem") & F.col("itemid").isNotNull())
    return clicks.groupBy("log_date", "itemid").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("mid").alias("devices"),
    )


def item_click_top(events: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` most clicked products (ties by product id text)."""
    w = Window.partitionBy("log_date").orderBy(F.col("clicks").desc(), F.col("itemid").asc())
    ranked = item_clicks_daily(events).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("log_date", F.col("rank").cast("int").alias("rank"), "itemid", "clicks", "devices")


def page_transition_counts(events: DataFrame) -> DataFrame:
    """Moves from page to next page over all events, with distinct devices."""
    moves = events.where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
    return moves.groupBy("pgid", "npgid").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("mid").alias("devices"),
    )


def coupon_claims_by_item(events: DataFrame) -> DataFrame:
    """Coupon claims, distinct accounts and distinct devices per day and product."""
    claims = events.where((F.col("evid") == "coupon") & F.col("itemid").isNotNull())
    return claims.groupBy("log_date", "itemid").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("uid").alias("accounts"),
        F.count_distinct("mid").alias("devices"),
    )


# -- sessions -----------------------------------------------------------------


def assign_sessions(
    logs: DataFrame,
    gap_ms: int,
    bucket_ms: int = 3_600_000,
    key: str = "mid",
    order: str = "line_id",
) -> DataFrame:
    """Add ``session_start``: the ts of the first log of the row's session.

    A log opens a new session when it comes more than ``gap_ms`` after the
    previous log of the same key (ties in ts are ordered by ``order``).  The key's
    timeline is cut into ``bucket_ms`` buckets so no task holds a whole busy
    key: gaps inside a bucket come from a window over (key, bucket); the first
    log of a bucket is compared with the last log of the key's previous bucket,
    and a session that runs over a bucket edge carries its start forward from a
    per-bucket summary.  The result does not depend on ``bucket_ms``.

    The summary needs only the key, ts and ``order``.  Where ``logs`` are costly
    to compute, ``order`` should name a column made from all others that are
    read: Spark then computes both inputs from the same shuffled rows.
    """
    bucketed = logs.withColumn("_bucket", F.floor(F.col("ts") / F.lit(bucket_ms)))
    w = Window.partitionBy(key, "_bucket").orderBy("ts", order)
    prev_ts = F.lag("ts").over(w)
    inner_start = F.when(F.col("ts") - F.col("_prev_ts") > gap_ms, F.col("ts"))
    with_prev = bucketed.withColumn("_prev_ts", prev_ts).withColumn("_inner_start", inner_start)
    running = with_prev.withColumn(
        "_local_start",
        F.last("_inner_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    buckets = with_prev.groupBy(key, "_bucket").agg(
        F.min("ts").alias("_b_first"),
        F.max("ts").alias("_b_last"),
        F.max("_inner_start").alias("_b_last_inner"),
    )
    bw = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_b_last").over(bw)
    first_is_new = prev_last.isNull() | ((F.col("_b_first") - prev_last) > gap_ms)
    buckets = buckets.withColumn("_first_is_new", first_is_new)
    buckets = buckets.withColumn(
        "_b_last_start",
        F.coalesce(F.col("_b_last_inner"), F.when(F.col("_first_is_new"), F.col("_b_first"))),
    )
    buckets = buckets.withColumn(
        "_carried",
        F.last("_b_last_start", ignorenulls=True).over(bw.rowsBetween(Window.unboundedPreceding, -1)),
    ).select(key, "_bucket", "_b_first", "_first_is_new", "_carried")

    joined = running.join(buckets, [key, "_bucket"], "inner")
    start = F.coalesce(
        F.col("_local_start"),
        F.when(F.col("_first_is_new"), F.col("_b_first")),
        F.col("_carried"),
    )
    drop = ["_bucket", "_prev_ts", "_inner_start", "_local_start", "_b_first", "_first_is_new", "_carried"]
    return joined.withColumn("session_start", start).drop(*drop)


def device_sessions(logs: DataFrame, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Sessions of each device split by more than ``gap_ms`` of silence (may cross midnight)."""
    with_sessions = assign_sessions(logs, gap_ms, bucket_ms=600_000)
    return with_sessions.groupBy("mid", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("kind") == "startup").alias("startups"),
        F.count_if(F.col("kind") == "event").alias("events"),
        F.count_distinct("uid").alias("accounts"),
    ).select("mid", "session_start", "session_end", "logs", "startups", "events", "accounts")


def startup_channel_daily(startups: DataFrame) -> DataFrame:
    """Start-ups, distinct devices and distinct accounts per day, channel and app version."""
    return startups.groupBy("log_date", "ch", "vs").agg(
        F.count(F.lit(1)).alias("startups"),
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("uid").alias("accounts"),
    )


def new_devices_by_channel(startups: DataFrame) -> DataFrame:
    """New devices per day by the channel and app version of their first start-up (ties: smaller line_id)."""
    first = startups.groupBy("mid").agg(
        F.min_by(F.struct("ts", "ch", "vs"), F.struct("ts", "line_id")).alias("_f")
    )
    return first.groupBy(
        utc_date_of_ms("_f.ts").alias("first_date"), F.col("_f.ch").alias("ch"), F.col("_f.vs").alias("vs")
    ).agg(F.count(F.lit(1)).alias("new_devices"))
