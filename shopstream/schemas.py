"""Explicit schemas: raw inputs, parsed records and stored tables.

Raw tables are read with these schemas so a scan never infers types, and JSON
bodies are parsed with all-text schemas (every value is read as text and cast
afterwards), because the app and the change feed send numbers both as JSON
numbers and as quoted strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# -- raw inputs ---------------------------------------------------------------

APP_LOG_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_ms", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

CDC_COLUMN = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
)
CDC_ROW = T.StructType([T.StructField("after_columns", T.ArrayType(CDC_COLUMN))])

CDC_ENTRIES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("database", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("rows", T.ArrayType(CDC_ROW)),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("query_date", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("page_size", T.IntegerType()),
    ]
)

DEVICE_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("mid", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("is_abuse", T.BooleanType()),
        T.StructField("reviewer", T.StringType()),
    ]
)

RAW_TABLES = {
    "app_log_lines": APP_LOG_LINES,
    "cdc_entries": CDC_ENTRIES,
    "search_requests": SEARCH_REQUESTS,
    "device_reviews": DEVICE_REVIEWS,
}

# -- JSON bodies of app logs (all values read as text) ------------------------

# Fields of a start-up log and of an event log as the app sends them.
STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]
LOG_BODY_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "evid", "pgid", "npgid", "itemid"]
LOG_BODY = T.StructType([T.StructField(name, T.StringType()) for name in LOG_BODY_FIELDS])
LOG_BODY_DDL = ", ".join(f"{name} string" for name in LOG_BODY_FIELDS)

# -- change-feed after images (all values are text) ---------------------------

USER_INFO_FIELDS = ["id", "login_name", "user_level", "birthday", "gender"]

# -- routed change rows (one per changed row of a routed entry) ---------------

CDC_ROUTED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("after", T.MapType(T.StringType(), T.StringType())),
    ]
)
