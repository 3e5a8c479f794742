"""Structured Streaming jobs: the same operators as the batch jobs, run continuously.

Every job reads a stream (a landing folder of Parquet files or a Kafka topic),
keeps its progress and state in a checkpoint folder, and writes through
``foreachBatch`` sinks that are idempotent per micro-batch:

* keyed tables (daily devices, orders, sale details, the user dimension, live
  counters) get each batch's changed rows as a new version of the touched
  partitions, written under the batch id, and are read as the latest version
  per key; the alert tables, whose rows depend on other stored windows, are
  upserted.  Either way, re-running a batch after a failure changes nothing;
* append-style outputs (topics, archives, quarantines) are written into a
  ``batch_id=<n>`` partition that a re-run of the same batch overwrites.

Stateful steps use event-time watermarks so state is evicted: de-duplication of
redelivered lines and change entries, the per-day first start-up of each device,
the sliding coupon windows, the order/line join buffers and the per-minute
live counters.  A row that arrives more than ``lateness`` behind the newest
event time may be ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import (
    mask_phone,
    is_json_object,
    ms_to_timestamp,
    parse_object,
    parsed_object,
    to_amount,
    utc_date_of_ms,
)
from shopstream.operators import alerts, applogs, cdc, orders, sales
from shopstream.schemas import USER_INFO_FIELDS
from shopstream.session import checkpoint_root
from shopstream.sources.sinks import latest_per_key, path_exists, read_live, upsert_partitioned
from shopstream.sources.versions import VERSION, append_version, read_versions

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
LOG_LATENESS = "3 days"
CDC_LATENESS = "1 hour"

TOPIC_RECORD_COLUMNS = ["seq", "row_pos", "arrival_time", "value"]


def _write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write one micro-batch under ``batch_id=<n>``; a re-run of the batch replaces its own files."""
    out = df.withColumn("batch_id", F.lit(batch_id))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, "batch_id")
        .format(fmt)
        .save(path)
    )


def _start(df: DataFrame, name: str, checkpoint: str, handler: Callable[[DataFrame, int], None],
           trigger: dict | None, output_mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(handler)
        .start()
    )


def topic_rows(records: DataFrame, topic: str) -> DataFrame:
    """Topic records (seq, row_pos, arrival_time, JSON value) as routed change rows with an ``after`` map."""
    return records.select(
        "seq", "row_pos", F.lit(topic).alias("topic"), "arrival_time",
        F.from_json("value", "map<string,string>").alias("after"),
    )


# -- log ingestion ------------------------------------------------------------


def _not_yet_written(batch: DataFrame, folders: list[str], batch_id: int) -> DataFrame:
    """The lines of a batch that no earlier batch wrote; line ids grow with time, so their range skips most stored files."""
    spark = batch.sparkSession
    first, last = batch.agg(F.min("line_id"), F.max("line_id")).first()
    for folder in folders:
        if path_exists(spark, folder):
            written = spark.read.schema("line_id long, batch_id int").parquet(folder).where(
                (F.col("batch_id") < batch_id) & F.col("line_id").between(first, last))
            batch = batch.join(written.select("line_id"), "line_id", "left_anti")
    return batch


def start_log_ingest(lines: DataFrame, out_root: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Stamp, route and archive arriving log lines; quarantine bodies that are not JSON objects.

    Outputs under ``out_root``: ``topics`` (topic, line_id, ts, log_date, value),
    ``archive`` (stamped JSON lines by log_date) and ``quarantine``.  No line is
    too late, and one delivered again is dropped, however much later it comes.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _not_yet_written(batch, [f"{out_root}/topics", f"{out_root}/quarantine"], batch_id)
        rows = applogs.ingest_rows(new).persist()
        try:
            routed = rows.where("is_object").select("topic", "line_id", "ts", "log_date", F.col("stamped").alias("value"))
            _write_batch_partition(routed, f"{out_root}/topics", batch_id, ["topic"])
            _write_batch_partition(routed.select("value", "log_date"), f"{out_root}/archive", batch_id,
                                   ["log_date"], fmt="text")
            rejected = rows.where(~F.col("is_object")).select(
                "line_id", F.lit("not_json").alias("reason"), F.col("ts").alias("received_ms"), "body"
            )
            _write_batch_partition(rejected, f"{out_root}/quarantine", batch_id, [])
        finally:
            rows.unpersist()

    return _start(lines.select("line_id", "received_ms", "body"), "log_ingest", checkpoint, handle, trigger)


def read_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """The routed rows written by :func:`start_log_ingest` (one row per line)."""
    topics = spark.read.parquet(f"{out_root}/topics").dropDuplicates(["line_id"])
    return topics.select("line_id", "topic", "ts", F.col("log_date").cast("date"), F.col("value").alias("stamped"))


# -- change-feed split ---------------------------------------------------------


def start_cdc_split(entries: DataFrame, out_root: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Route arriving change entries into the order, order-line and user topics under ``out_root/topics``.

    No entry is too late.  One delivered again is dropped within its batch;
    across batches :func:`read_topic_rows` keeps one row per (seq, row_pos), and
    the tables built from the topics keep the latest row per key anyway.
    """
    routed_entries = (
        cdc.cdc_row_changes(entries)
        .select("seq", "arrival_time", cdc.route_topic().alias("topic"), "rows")
        .where(F.col("topic").isNotNull())
    )
    rows = routed_entries.select("seq", "arrival_time", "topic", F.posexplode("rows").alias("pos", "row")).select(
        "topic", "seq", (F.col("pos") + 1).cast("int").alias("row_pos"), "arrival_time",
        F.to_json(cdc.after_image_map(F.col("row.after_columns"))).alias("value"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch.dropDuplicates(["seq", "row_pos"]), f"{out_root}/topics", batch_id, ["topic"])

    return _start(rows, "cdc_split", checkpoint, handle, trigger)


def read_topic_rows(spark: SparkSession, topics_root: str) -> DataFrame:
    """All routed rows written by :func:`start_cdc_split`, with the ``after`` map."""
    stored = spark.read.parquet(topics_root).dropDuplicates(["seq", "row_pos"])
    return stored.select(
        "seq", "row_pos", "topic", "arrival_time", F.from_json("value", "map<string,string>").alias("after")
    )


# -- quarantine of unreadable log lines ---------------------------------------


def start_log_quarantine(lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep arriving lines that cannot be parsed or name no device, with the reason.

    The filter works on values read from one parse of the body: Spark would else
    move it below the parse and read the body anew for each condition.
    """
    columns = ["line_id", "received_ms", "body"]
    read = F.struct(is_json_object("body", F.col("_f")).alias("_is_object"), parsed_object(F.col("_f"))["mid"].alias("_mid"))
    parsed = lines.select(*columns, parse_object("body", "mid string").alias("_f")).select(*columns, F.inline(F.array(read)))
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_json"))
        .when(F.col("_mid").isNull() | (F.col("_mid") == F.lit("")), F.lit("no_mid"))
    )
    rejected = parsed.select("line_id", reason.alias("reason"), "received_ms", "body").where(F.col("reason").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, out_path, batch_id, [])

    return _start(rejected, "log_quarantine", checkpoint, handle, trigger)


# -- daily active devices -------------------------------------------------------


def start_dau(lines: DataFrame, table_path: str, checkpoint: str, lateness: str = LOG_LATENESS,
              trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily-active-device table current: each device's first start-up per UTC day.

    The state holds, per (day, device), the earliest start-up seen so far and is
    evicted once the watermark passes the day.  Each micro-batch appends only the
    changed (day, device) rows as a new version of the day partitions
    (:mod:`shopstream.sources.versions`); readers see the earliest start-up per
    key (ties: smaller line id).  The table is tied to this checkpoint: versions
    are micro-batch ids.
    """
    startups = (
        applogs.classify_app_logs(lines)
        .where(F.col("kind") == "startup")
        .select(*applogs.STARTUP_COLUMNS)
        .withColumn("_event_time", ms_to_timestamp("ts"))
        .withWatermark("_event_time", lateness)
    )
    row = F.struct(*[F.col(c) for c in applogs.STARTUP_COLUMNS])
    firsts = startups.groupBy(F.window("_event_time", "1 day").alias("_day"), "mid").agg(
        F.min_by(row, F.struct("ts", "line_id")).alias("_r")
    ).select(*[F.col(f"_r.{c}").alias(c) for c in applogs.STARTUP_COLUMNS])

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_version(batch, table_path, "log_date", batch_id)

    return _start(firsts, "dau", checkpoint, handle, trigger, output_mode="update")


def read_dau(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily-active-device table kept by :func:`start_dau`: the earliest start-up per (day, device)."""
    earliest_first = [-F.col("ts"), -F.col("line_id")]
    return read_versions(spark, table_path, ["log_date", "mid"], earliest_first).select(*applogs.STARTUP_COLUMNS)


# -- orders and users -----------------------------------------------------------


def start_order_table(order_records: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the masked order table current from the order topic.

    Per batch: latest row per id within the batch, masked, appended as a new
    version of its create_date partitions; readers see per id the row with the
    largest (seq, row_pos).  Rows without id or readable create_time go to
    ``rejects_path``.
    """
    routed = topic_rows(order_records, "order")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = orders.order_rows_with_rejects(batch).persist()
        try:
            # A rejected row still replaces older rows of its id: it is stored without a date, which readers leave out.
            table = parsed.where(F.col("id").isNotNull()).select(
                "id", "user_id", "province_id", "order_status", "payment_way",
                mask_phone("consignee_tel").alias("consignee_tel"),
                "total_amount", "create_time", "create_date", "create_hour", "seq", "row_pos",
            )
            append_version(table, table_path, "create_date", batch_id)
            rejected = parsed.where(F.col("reject_reason").isNotNull()).drop("row_pos")
            _write_batch_partition(rejected, rejects_path, batch_id, [])
        finally:
            parsed.unpersist()

    return _start(routed, "order_table", checkpoint, handle, trigger)


def read_order_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The order table kept by :func:`start_order_table`: per id the row with the largest (seq, row_pos)."""
    return read_versions(spark, table_path, ["id"], ["seq", "row_pos"]).where(
        F.col("create_date").isNotNull()).select(*orders.ORDER_TABLE_COLUMNS)


def start_user_dimension(user_records: DataFrame, table_path: str, checkpoint: str, buckets: int = 16,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the user dimension current: per id the row with the largest (seq, row_pos) seen so far.

    Each batch appends its user changes as a new version of the hash buckets of
    their ids; readers take the latest (seq, row_pos) per id.
    """
    routed = topic_rows(user_records, "user")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = sales.user_changes(batch).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
        append_version(changes, table_path, "bucket", batch_id)

    return _start(routed, "user_dimension", checkpoint, handle, trigger)


def read_user_dimension(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored user dimension (empty before the first batch)."""
    schema = "id string, login_name string, user_level string, birthday string, gender string, seq long"
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return read_versions(spark, table_path, ["id"], ["seq", "row_pos"]).select(*USER_INFO_FIELDS, "seq")


# -- sale details ---------------------------------------------------------------


def start_sale_details(order_records: DataFrame, line_records: DataFrame, user_table: str, table_path: str,
                       checkpoint: str, tolerance_s: int = sales.DEFAULT_TOLERANCE_S,
                       lateness: str = CDC_LATENESS, as_of: str = sales.DEFAULT_AS_OF,
                       trigger: dict | None = None) -> StreamingQuery:
    """Join the order and line streams within ``tolerance_s`` of arrival and upsert sale details.

    Both sides are buffered in the join state until the watermark passes their
    arrival time plus the bound.  Each batch looks up buyers in the user
    dimension as stored at that moment.  The position of every order and line row
    is kept beside the table (``<table_path>_latest``), so that readers leave out
    sales of rows that a later one has replaced.
    """
    order_rows = orders.parse_orders(topic_rows(order_records, "order")).where(
        F.col("id").isNotNull() & F.col("event_time").isNotNull()
    ).withWatermark("arrival_time", lateness)
    line_rows = (
        topic_rows(line_records, "order_detail")
        .select(
            F.col("after")["id"].alias("id"), F.col("after")["order_id"].alias("order_id"),
            F.col("after")["sku_id"].alias("sku_id"), F.col("after")["sku_name"].alias("sku_name"),
            to_amount(F.col("after")["order_price"]).alias("order_price"),
            "arrival_time", "seq", "row_pos",
        )
        .where(F.col("id").isNotNull())
        .withWatermark("arrival_time", lateness)
    )
    o = order_rows.select(
        F.col("id").alias("o_id"), "order_status", "create_time", "user_id", F.col("create_date").alias("dt"),
        F.col("arrival_time").alias("o_arrival"), F.col("seq").alias("o_seq"), F.col("row_pos").alias("o_pos"),
    )
    ln = line_rows.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name", F.col("order_price").alias("sku_price"),
        F.col("arrival_time").alias("l_arrival"), F.col("seq").alias("l_seq"), F.col("row_pos").alias("l_pos"),
    )
    bound = F.expr(f"INTERVAL {int(tolerance_s)} SECONDS")
    pairs = ln.join(
        o,
        (ln["order_id"] == o["o_id"])
        & (ln["l_arrival"] >= o["o_arrival"] - bound)
        & (ln["l_arrival"] <= o["o_arrival"] + bound),
        "inner",
    )
    positions = [
        topic_rows(records, topic).select(F.lit(topic).alias("topic"), F.col("after")["id"].alias("id"), "seq", "row_pos")
        for records, topic in ((order_records, "order"), (line_records, "order_detail"))
    ]
    rows = pairs.unionByName(positions[0].unionByName(positions[1]), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            seen = batch.where(F.col("topic").isNotNull() & F.col("id").isNotNull()).select("topic", "id", "seq", "row_pos")
            append_version(seen, f"{table_path}_latest", "topic", batch_id)
            users = read_user_dimension(spark, user_table)
            enriched = sales.enrich_with_users(
                batch.where(F.col("topic").isNull()), users, as_of, carry=["l_seq", "l_pos", "o_seq", "o_pos"])
            append_version(enriched, table_path, "dt", batch_id)
        finally:
            batch.unpersist()

    return _start(rows, "sale_details", checkpoint, handle, trigger)


def read_sale_details(spark: SparkSession, table_path: str) -> DataFrame:
    """The sale-detail table kept by :func:`start_sale_details`: one row per order line, from the latest rows of both."""
    current = read_versions(spark, table_path, ["order_detail_id"], ["l_seq", "l_pos", "o_seq", "o_pos"])
    latest = read_versions(spark, f"{table_path}_latest", ["topic", "id"], ["seq", "row_pos"])
    for topic, row_id, seq, pos in (("order", "order_id", "o_seq", "o_pos"), ("order_detail", "order_detail_id", "l_seq", "l_pos")):
        rows = latest.where(F.col("topic") == topic).select(
            F.col("id").alias(row_id), F.col("seq").alias(seq), F.col("row_pos").alias(pos))
        current = current.join(rows, [row_id, seq, pos], "left_semi")
    return current.select(*sales.SALE_COLUMNS)


# -- coupon alerts ----------------------------------------------------------------


def start_coupon_alerts(events: DataFrame, slots_path: str, alerts_path: str, checkpoint: str,
                        lateness: str = LOG_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Raise coupon-abuse alerts from sliding event-time windows, one per device and minute.

    ``events`` are parsed event rows (with ``line_id``).  The state holds each
    device's actions once, however often they are delivered, in the 5-second
    slot they belong to, until the watermark passes it.
    Every batch stores the slots that changed, looks again at those windows they
    are part of that have claims enough to alert, and upserts by alert id what that changes: new alerts, others
    for the same minute, and those that no longer hold, e.g. after a late click.
    """
    ev = (
        events.where(F.col("evid").isNotNull())
        .select("line_id", "mid", "uid", "evid", "itemid", "ts", ms_to_timestamp("ts").alias("event_time"))
        .withWatermark("event_time", lateness)
    )
    slots_a_minute = alerts.MINUTE_MS // alerts.SLIDE_MS

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = F.col("slot") * alerts.SLIDE_MS
        changed = batch.withColumn("dt", utc_date_of_ms(start)).persist()
        try:
            span = changed.agg(F.min("slot"), F.max("slot"), F.min("dt"), F.max("dt")).first()
            if span[0] is None:
                return
            append_version(changed, slots_path, "dt", batch_id)
            touched = alerts.touched_minutes(changed.select("mid", start.alias("ts"))).persist()
            stored = spark.read.schema(changed.withColumn(VERSION, F.lit(0).cast("long")).schema).parquet(slots_path).where(
                F.col("dt").between(F.date_sub(F.lit(span[2]), 1), F.date_add(F.lit(span[3]), 1))
                & F.col("slot").between(span[0] - 2 * slots_a_minute, span[1] + 2 * slots_a_minute))
            needed = alerts.slots_that_can_alert(stored, touched)
            current = latest_per_key(stored.join(needed, ["mid", "slot"], "left_semi"), ["mid", "slot"], [VERSION])
            found = alerts.alerts_from_windows(alerts.windows_of_slots(current)).join(touched.select("alert_id"), "alert_id", "left_semi")
            row = F.struct(*alerts.ALERT_COLUMNS)
            old = read_alerts(spark, alerts_path) if path_exists(spark, alerts_path) else found.limit(0)
            old = old.where(F.col("dt").between(span[2], F.date_add(F.lit(span[3]), 1))).join(touched.select("alert_id"), "alert_id", "left_semi")
            both = old.select("alert_id", row.alias("old")).join(found.select("alert_id", row.alias("new")), "alert_id", "full")
            delta = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
                F.coalesce("new", "old").alias("row"), F.col("new").isNull().alias("_tombstone")).select("row.*", "_tombstone")
            checkpoint_root(spark)
            delta = delta.checkpoint()
            if not delta.isEmpty():
                upsert_partitioned(spark, delta, alerts_path, keys=["alert_id"], partition_col="dt", keys_move=False)
            touched.unpersist()
        finally:
            changed.unpersist()

    return _start(alerts.slot_evidence(ev), "coupon_alerts", checkpoint, handle, trigger, output_mode="update")


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The stored alerts without deleted ids."""
    return read_live(spark, alerts_path).select(*alerts.ALERT_COLUMNS)


# -- live counters -----------------------------------------------------------------


def start_live_gmv_by_minute(order_records: DataFrame, out_path: str, checkpoint: str, buckets: int = 16,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep the time and amount of every order current for :func:`read_live_gmv_by_minute`.

    Each batch appends the latest row of its orders as a new version of the hash
    buckets of their ids, so a corrected amount, a changed time and an order
    that arrives late all reach the minute they belong to.
    """
    routed = topic_rows(order_records, "order")

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = orders.order_rows_with_rejects(batch).where(F.col("id").isNotNull())
        rows = latest.select("id", "event_time", "total_amount", "seq", "row_pos",
                             F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket"))
        append_version(rows, out_path, "bucket", batch_id)

    return _start(routed, "live_gmv_by_minute", checkpoint, handle, trigger)


def read_live_gmv_by_minute(spark: SparkSession, out_path: str) -> DataFrame:
    """Orders and exact order amount per minute of creation time, from the latest row of each order."""
    current = read_versions(spark, out_path, ["id"], ["seq", "row_pos"]).where(F.col("event_time").isNotNull())
    return current.groupBy(F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("gmv"),
    ).select(F.col("w.start").alias("window_start"), "orders", "gmv")


def start_live_action_rate(lines: DataFrame, out_path: str, checkpoint: str, lateness: str = LOG_LATENESS,
                           trigger: dict | None = None) -> StreamingQuery:
    """Count the distinct events of every minute, user action and device for :func:`read_live_action_rate`.

    Each device has a state row and a stored row of its own, so a busy minute
    spreads over all tasks.
    """
    events = (
        applogs.classify_app_logs(lines)
        .where((F.col("kind") == "event") & F.col("evid").isNotNull())
        .select("line_id", "mid", "evid", ms_to_timestamp("ts").alias("event_time"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["line_id"])
    )
    per_device = events.groupBy(F.window("event_time", "1 minute").alias("w"), "evid", "mid").agg(
        F.count(F.lit(1)).alias("events")
    ).select(F.col("w.start").alias("window_start"), "evid", "mid", "events")

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_version(batch.withColumn("day", F.to_date("window_start")), out_path, "day", batch_id)

    return _start(per_device, "live_action_rate", checkpoint, handle, trigger, output_mode="update")


def read_live_action_rate(spark: SparkSession, out_path: str) -> DataFrame:
    """Per minute and user action: distinct events and exact distinct devices."""
    current = read_versions(spark, out_path, ["window_start", "evid", "mid"], [])
    return current.groupBy("window_start", "evid").agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("devices"))


# -- what arrives ------------------------------------------------------------------


def start_record_counts(records: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Note every record (topic, day, id, pos) that arrives, for :func:`read_record_counts`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_version(batch.distinct(), out_path, "topic", batch_id)

    return _start(records, "record_counts", checkpoint, handle, trigger)


def read_record_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Records per topic and day, each counted once however often it was delivered."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], "topic string, day date, records long")
    noted = spark.read.schema("topic string, day date, id long, pos int").parquet(out_path).select("topic", "day", "id", "pos").distinct()
    return noted.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("records"))


PREVIEW_COLUMNS = ["seq", "id", "user_id", "order_status", "consignee_tel", "total_amount", "create_time"]


def start_order_preview(order_records: DataFrame, out_path: str, checkpoint: str, n: int = 10, show: bool = False,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep, and with ``show`` print, the first ``n`` orders of every micro-batch by arrival, with masked phones.

    Records without an id or a readable time are left out, as in the order
    table.  One delivered again counts in its first micro-batch only.
    """
    parsed = orders.parse_orders(topic_rows(order_records, "order")).where(F.col("id").isNotNull() & F.col("event_time").isNotNull())
    seen_path = f"{out_path}_seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(["seq", "row_pos"])
        if path_exists(spark, seen_path):
            first, last = batch.agg(F.min("seq"), F.max("seq")).first()
            seen = spark.read.schema("seq long, row_pos int, batch_id int").parquet(seen_path).where(
                (F.col("batch_id") < batch_id) & F.col("seq").between(first, last))
            new = new.join(seen.select("seq", "row_pos"), ["seq", "row_pos"], "left_anti")
        new = new.withColumn("consignee_tel", mask_phone("consignee_tel")).persist()
        try:
            _write_batch_partition(new.select("seq", "row_pos"), seen_path, batch_id, [])
            place = F.row_number().over(Window.orderBy("arrival_time", "seq", "row_pos"))
            top = new.orderBy("arrival_time", "seq", "row_pos").limit(n).select(
                place.cast("int").alias("position"), F.lit(new.count()).cast("long").alias("batch_rows"), *PREVIEW_COLUMNS)
            _write_batch_partition(top, out_path, batch_id, [])
            if show:
                top.show(n, truncate=False)
        finally:
            new.unpersist()

    return _start(parsed, "order_preview", checkpoint, handle, trigger)


def read_order_preview(spark: SparkSession, out_path: str) -> DataFrame:
    """The rows that :func:`start_order_preview` has kept, with their micro-batch."""
    schema = ("batch_id long, position int, batch_rows long, seq long, id string, user_id string, order_status string, "
              "consignee_tel string, total_amount decimal(18,2), create_time string")
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(out_path)
    return stored.select("batch_id", "position", "batch_rows", *PREVIEW_COLUMNS)
