"""Time columns.

Dates and hours are derived arithmetically from epoch milliseconds, so they are
UTC whatever the session time zone is, and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# create_time layout of the shop database: yyyy-MM-dd HH:mm:ss
_DATETIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_of_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_of_ms(ms: Column | str) -> Column:
    """Zero-padded two-digit UTC hour ('00'-'23') of an epoch-millisecond value."""
    hour = F.pmod(F.floor(_col(ms) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("string")
    return F.lpad(hour, 2, "0")


def ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a TIMESTAMP (an instant)."""
    return F.timestamp_millis(_col(ms))


def timestamp_to_ms(ts: Column | str) -> Column:
    """TIMESTAMP (an instant) to epoch milliseconds."""
    return F.unix_millis(_col(ts))


def parse_utc_datetime(text: Column | str) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text as a UTC instant; null when unreadable.

    The text must match the layout exactly and name a real date and time.
    """
    t = _col(text)
    parts = [F.regexp_extract(t, _DATETIME_PATTERN, i).cast("int") for i in range(1, 7)]
    readable = t.rlike(_DATETIME_PATTERN)
    stamp = F.try_make_timestamp(*parts, timezone=F.lit("UTC"))
    return F.when(readable, stamp)


def utc_date_of_datetime_text(text: Column | str) -> Column:
    """The date part of readable 'yyyy-MM-dd HH:mm:ss' text (no zone shift)."""
    t = _col(text)
    return F.when(parse_utc_datetime(t).isNotNull(), F.to_date(F.substring(t, 1, 10)))


def hour_of_datetime_text(text: Column | str) -> Column:
    """The two-digit hour of readable 'yyyy-MM-dd HH:mm:ss' text (no zone shift)."""
    t = _col(text)
    return F.when(parse_utc_datetime(t).isNotNull(), F.substring(t, 12, 2))


def parse_iso_date(text: Column | str) -> Column:
    """Read 'yyyy-MM-dd' text as a DATE; null when unreadable (e.g. '0000-00-00')."""
    t = _col(text)
    pattern = r"^(\d{4})-(\d{2})-(\d{2})$"
    y, m, d = (F.regexp_extract(t, pattern, i).cast("int") for i in (1, 2, 3))
    made = F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0), timezone=F.lit("UTC"))
    days = F.floor(F.unix_seconds(made) / F.lit(86_400)).cast("int")
    return F.when(t.rlike(pattern), F.date_from_unix_date(days))


def whole_years_365(birthday: Column | str, as_of: str) -> Column:
    """Whole 365-day periods from a 'yyyy-MM-dd' birthday to ``as_of``; 0 when unreadable.

    This is not calendar age: a period is always 365 days, leap days included.
    """
    born = parse_iso_date(birthday)
    days = F.datediff(F.to_date(F.lit(as_of)), born)
    return F.coalesce((days / F.lit(365)).cast("int"), F.lit(0))


def local_date_of_ms(ms: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-millisecond value in time zone ``tz`` (DST-aware)."""
    shifted = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(_col(ms)), tz))
    return utc_date_of_ms(shifted)


def local_hour_of_ms(ms: Column | str, tz: str = "UTC") -> Column:
    """Two-digit hour of an epoch-millisecond value in time zone ``tz`` (DST-aware)."""
    shifted = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(_col(ms)), tz))
    return utc_hour_of_ms(shifted)


def with_log_time(df, ts_col: str = "ts", tz: str = "UTC"):
    """Add ``log_date`` and ``log_hour`` of an epoch-millisecond column in zone ``tz``.

    The result does not depend on the session time zone.
    """
    if tz == "UTC":
        return df.withColumn("log_date", utc_date_of_ms(ts_col)).withColumn("log_hour", utc_hour_of_ms(ts_col))
    return df.withColumn("log_date", local_date_of_ms(ts_col, tz)).withColumn("log_hour", local_hour_of_ms(ts_col, tz))
