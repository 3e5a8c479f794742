"""Compare a Spark query's rows with its DuckDB reference SQL as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ["app_log_lines", "cdc_entries", "search_requests", "device_reviews"]


def normalise(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((normalise(k), normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def spark_spark_timezone_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, sql: str, data_dir: str) -> tuple[bool, str]:
    """True when the Spark DataFrame and the SQL give the same rows (column names must match)."""
    s_cols, s_rows = spark_spark_timezone_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    if sorted(s_cols) != sorted(d_cols):
        return False, f"columns differ: spark={s_cols} sql={d_cols}"
    order = [d_cols.index(c) for c in s_cols]
    s = Counter(tuple(normalise(v) for v in r) for r in s_rows)
    d = Counter(tuple(normalise(r[i]) for i in order) for r in d_rows)
    if s == d:
        return True, f"{sum(s.values())} rows match"
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    return False, (
        f"spark rows={sum(s.values())} sql rows={sum(d.values())}\n"
        f"only in spark: {only_s}\nonly in sql: {only_d}\ncolumns: {s_cols}"
    )
