"""App log ingestion: stamp, route, parse and quarantine collected log uploads.

Each collected line has the collector's sequence number ``line_id``, its receive
time ``received_ms`` (the log's event time) and the JSON ``body`` the app sent.
A line may be delivered more than once (same ``line_id``, same content).

* ``stamp_and_route`` is the collector's step: keep JSON-object bodies, replace
  any client ``ts`` by the receive time, and route start-ups to topic ``start``
  and everything else to topic ``event``.
* ``startup_logs`` / ``event_logs`` parse bodies into typed rows with an
  explicit all-text schema; ``log_rejects`` holds the lines that cannot be
  parsed or name no device.  Every distinct line lands in exactly one of them.

Each body is parsed once, and repeated deliveries are removed by one
aggregation on ``line_id`` after the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import parse_object, parsed_is_object, parsed_object, plain_numbers, stamp_json, utc_date_of_ms, utc_hour_of_ms
from shopstream.schemas import EVENT_FIELDS, LOG_BODY, LOG_BODY_DDL, STARTUP_FIELDS

STARTUP_COLUMNS = ["line_id", *STARTUP_FIELDS, "ts", "log_date", "log_hour"]
EVENT_COLUMNS = ["line_id", *EVENT_FIELDS, "ts", "log_date", "log_hour"]
REJECT_COLUMNS = ["line_id", "reason", "received_ms", "body"]
INGEST_COLUMNS = ["line_id", "topic", "ts", "log_date", "stamped"]

START_TOPIC = "start"
EVENT_TOPIC = "event"


def _reject_reason(is_object: Column, mid: Column) -> Column:
    return (
        F.when(~is_object, F.lit("not_json"))
        .when(mid.isNull() | (mid == F.lit("")), F.lit("no_mid"))
    )


def classify_app_logs(lines: DataFrame) -> DataFrame:
    """Parse every raw line (repeats included) into typed fields plus its kind.

    ``kind`` is ``startup`` (type exactly 'startup'), ``event`` (any other or no
    type) or ``reject``; ``reason`` says why a line is rejected.  Values are
    the body's values as text: numbers become their decimal text, and text is
    kept as sent.  ``ts`` is the receive time; a ``ts`` inside the body is ignored.
    A filter on the result works on parsed values: Spark would else move it below
    the parse and read the body anew for every field it depends on.
    """
    body = parse_object("body", LOG_BODY_DDL)
    parsed = lines.select("line_id", "received_ms", "body", body.alias("_f")).select(
        "line_id", "received_ms", "body", parsed_is_object(F.col("_f")).alias("_is_object"),
        plain_numbers(parsed_object(F.col("_f")), LOG_BODY.fieldNames(), "body").alias("_f"),
    ).select("line_id", "received_ms", "body", F.inline(F.array(F.struct("_is_object", "_f"))))
    reason = _reject_reason(F.col("_is_object"), F.col("_f.mid"))
    kind = (
        F.when(reason.isNotNull(), F.lit("reject"))
        .when(F.col("_f.type") == F.lit("startup"), F.lit("startup"))
        .otherwise(F.lit("event"))
    )
    return parsed.select(
        "line_id",
        "received_ms",
        "body",
        kind.alias("kind"),
        reason.alias("reason"),
        *[F.col(f"_f.{name}").alias(name) for name in LOG_BODY.fieldNames()],
        F.col("received_ms").alias("ts"),
        utc_date_of_ms("received_ms").alias("log_date"),
        utc_hour_of_ms("received_ms").alias("log_hour"),
    )


def distinct_logs(lines: DataFrame) -> DataFrame:
    """Every distinct line, parsed once: kind, reason and all typed fields.

    Repeated deliveries are collapsed by one aggregate on ``line_id`` whose input
    is the parsed row.  Filters on ``kind`` therefore sit above the aggregate:
    Spark cannot push them below it, so no body is parsed twice, and the parse
    runs wherever the rows are when the aggregate's shuffle starts.  Copies are
    equal, so columns are kept one by one and those a caller does not use drop
    out of the shuffle.  The raw body is carried only for rejected lines, which
    are few.
    """
    classified = classify_app_logs(lines).withColumn(
        "body", F.when(F.col("kind") == F.lit("reject"), F.col("body"))
    )
    return classified.dropDuplicates(["line_id"])


def startup_logs(lines: DataFrame) -> DataFrame:
    """Typed start-up rows, one per distinct ``line_id`` (repeated deliveries count once)."""
    return distinct_logs(lines).where(F.col("kind") == "startup").select(*STARTUP_COLUMNS)


def event_logs(lines: DataFrame) -> DataFrame:
    """Typed event rows (every readable line whose type is not exactly 'startup')."""
    return distinct_logs(lines).where(F.col("kind") == "event").select(*EVENT_COLUMNS)


def log_rejects(lines: DataFrame) -> DataFrame:
    """Quarantined lines with the reason: ``not_json`` or ``no_mid``."""
    return distinct_logs(lines).where(F.col("kind") == "reject").select(*REJECT_COLUMNS)


def all_logs(lines: DataFrame) -> DataFrame:
    """Start-ups and events together (``kind`` tells which), one row per distinct line."""
    cols = ["line_id", "kind", "mid", "uid", "evid", "pgid", "npgid", "itemid", "ts", "log_date", "log_hour"]
    return distinct_logs(lines).where(F.col("kind") != "reject").select(*cols)


def ingest_rows(lines: DataFrame) -> DataFrame:
    """The collector's step for every distinct line: routing and stamping, or the raw body to quarantine.

    ``is_object`` tells whether the body is a JSON object.  Objects get
    ``topic`` and ``stamped`` (the body with ``ts`` set to the receive time as a
    number); other lines keep ``body`` for the quarantine.
    """
    head = parse_object("body", "type string")
    is_start = parsed_object(head)["type"] == F.lit("startup")
    is_object = parsed_is_object(head)
    rows = lines.select(
        "line_id",
        is_object.alias("is_object"),
        F.when(F.coalesce(is_start, F.lit(False)), F.lit(START_TOPIC)).otherwise(F.lit(EVENT_TOPIC)).alias("topic"),
        F.col("received_ms").alias("ts"),
        utc_date_of_ms("received_ms").alias("log_date"),
        F.when(is_object, stamp_json("body", "received_ms")).alias("stamped"),
        F.when(~is_object, F.col("body")).alias("body"),
    )
    payload = ["is_object", "topic", "ts", "log_date", "stamped", "body"]
    return (
        rows.groupBy("line_id")
        .agg(F.any_value(F.struct(*payload)).alias("_r"))
        .select("line_id", *[F.col(f"_r.{c}").alias(c) for c in payload])
    )


def stamp_and_route(lines: DataFrame) -> DataFrame:
    """The collector's step, one row per distinct line with a JSON-object body.

    ``stamped`` is the body with ``ts`` set to the receive time (as a number);
    ``topic`` is ``start`` for type exactly 'startup', else ``event`` (a missing
    device does not stop routing).  Bodies that are not JSON objects are left
    out here and quarantined by :func:`log_rejects`.
    """
    return ingest_rows(lines).where(F.col("is_object")).select(*INGEST_COLUMNS)
