"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from shopstream.functions import (
    alert_id,
    has_all_tokens,
    hour_of_datetime_text,
    is_json_object,
    mask_phone,
    parse_iso_date,
    parse_utc_datetime,
    percent,
    round_half_up_1,
    search_tokens,
    stamp_json,
    to_amount,
    to_count,
    utc_date_of_datetime_text,
    utc_date_of_ms,
    utc_hour_of_ms,
    whole_years_365,
)

T = 1597744800000  # 2020-08-18 10:00:00 UTC


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_mask_phone(spark):
    df = one_col(spark, ["13812345678", "12345", "", None])
    got = [r[0] for r in df.select(mask_phone("v")).collect()]
    assert got == ["138****5678", "123****2345", "****", None]


def test_whole_years_are_365_day_periods(spark):
    df = one_col(spark, ["1995-08-25", "1995-08-26", None, "0000-00-00", "not a date", "1995-02-30"])
    got = [r[0] for r in df.select(whole_years_365("v", "2020-08-18")).collect()]
    assert got == [25, 24, 0, 0, 0, 0]


def test_amounts_and_counts(spark):
    df = one_col(spark, ["12.5", " 2.345 ", "-2.345", "", "n/a", None, "80.6", "1e3"])
    got = [r[0] for r in df.select(to_amount("v")).collect()]
    assert got == [Decimal("12.50"), Decimal("2.35"), Decimal("-2.35"), None, None, None, Decimal("80.60"),
                   Decimal("1000.00")]
    counts = one_col(spark, ["3", " 7 ", "", "n/a", "2.5", None])
    assert [r[0] for r in counts.select(to_count("v")).collect()] == [3, 7, None, None, None, None]


def test_percent_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (2, 3), (0, 0), (5, None)], "p long, t long")
    got = [r[0] for r in df.select(percent("p", "t")).collect()]
    assert got == [6.3, 33.3, 66.7, 0.0, 0.0]
    rem = spark.createDataFrame([(100.0 - 6.3 - 93.8,), (100.0 - 33.3 - 33.3,)], "x double")
    assert [r[0] for r in rem.select(round_half_up_1("x")).collect()] == [-0.1, 33.4]


def test_utc_date_and_hour_of_ms(spark):
    df = one_col(spark, [T, T - 1, 0, 1772409931438], "long")
    rows = df.select(utc_date_of_ms("v"), utc_hour_of_ms("v")).collect()
    assert [(r[0], r[1]) for r in rows] == [
        (dt.date(2020, 8, 18), "10"),
        (dt.date(2020, 8, 18), "09"),
        (dt.date(1970, 1, 1), "00"),
        (dt.date(2026, 3, 2), "00"),
    ]


def test_session_time_zone_does_not_change_dates(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        df = one_col(spark, [T - 1], "long")
        assert df.select(utc_date_of_ms("v"), utc_hour_of_ms("v")).first() == (dt.date(2020, 8, 18), "09")
        text = one_col(spark, ["2026-03-05 23:30:00"])
        row = text.select(utc_date_of_datetime_text("v"), hour_of_datetime_text("v"),
                          F.unix_millis(parse_utc_datetime("v"))).first()
        assert row[0] == dt.date(2026, 3, 5) and row[1] == "23" and row[2] == 1772753400000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_datetime_text_must_be_exact(spark):
    df = one_col(spark, ["2026-03-05 10:11:12", "2026-03-05T10:11:12", "2026-02-30 10:00:00", "", None,
                         "2026-03-05 10:11:12.5", "2026-03-05 24:00:00"])
    got = [r[0] for r in df.select(utc_date_of_datetime_text("v")).collect()]
    assert got == [dt.date(2026, 3, 5), None, None, None, None, None, None]
    dates = one_col(spark, ["2024-02-29", "2023-02-29", "0000-00-00", "2024-2-9"])
    assert [r[0] for r in dates.select(parse_iso_date("v")).collect()] == [dt.date(2024, 2, 29), None, None, None]


def test_search_tokens(spark):
    df = one_col(spark, ["小米Play 手机", "手机 小米", "PLAY", "pla", "", None, "ＡＢＣ a_b x-1"])
    got = [r[0] for r in df.select(search_tokens("v")).collect()]
    assert got == [["小", "米", "play", "手", "机"], ["手", "机", "小", "米"], ["play"], ["pla"], [], None,
                   ["ａｂｃ", "a", "b", "x", "1"]]


def test_keyword_matching(spark):
    name = "小米Play 手机"
    cases = [("手机 小米", True), ("PLAY", True), ("pla", False), ("", False), (None, False), ("   ", False)]
    df = spark.createDataFrame([(name, k) for k, _ in cases], "name string, kw string")
    got = [r[0] for r in df.select(has_all_tokens(search_tokens("name"), search_tokens("kw"))).collect()]
    assert got == [want for _, want in cases]


def test_alert_id(spark):
    df = spark.createDataFrame([("mid_1", T + 29_999), ("mid_1", T + 60_000)], "m string, ts long")
    assert [r[0] for r in df.select(alert_id("m", "ts")).collect()] == ["mid_1-26629080", "mid_1-26629081"]


def test_json_object_detection(spark):
    # Bodies made up for the test: truncated JSON, plain text, arrays, scalars.
    bodies = ['{"mid":"a"}', '{"mid":"a","uid":7', "uploadError&code=23", "[1,2]", '"text"', "", "{}", None]
    got = [r[0] for r in one_col(spark, bodies).select(is_json_object("v")).collect()]
    assert got == [True, False, False, False, False, False, True, False]


def test_stamp_keeps_fields_and_replaces_ts(spark):
    # A made-up app body with a wrong client ts in seconds and nested and numeric values.
    body = '{"mid":"m1","uid":7,"ts":"1597744","x":{"a":[1,2]},"f":1.5,"b":true,"n":null}'
    df = spark.createDataFrame([(body, T), ('{"ts":1}', T), ("{}", T)], "body string, r long")
    rows = [json.loads(r[0]) for r in df.select(stamp_json("body", "r")).collect()]
    assert rows[0] == {"mid": "m1", "uid": 7, "ts": T, "x": {"a": [1, 2]}, "f": 1.5, "b": True, "n": None}
    assert rows[1] == {"ts": T}
    assert rows[2] == {"ts": T}


def test_log_time_in_another_zone(spark):
    from shopstream.functions import with_log_time

    # 2026-03-08 07:30 UTC is 23:30 on 03-07 in Los Angeles (PST, before the DST switch at 10:00 UTC)
    # and 2026-03-08 10:30 UTC is 03:30 on 03-08 (PDT, after it).
    ms = [1772955000000, 1772965800000]
    df = spark.createDataFrame([(m,) for m in ms], "ts long")
    got = [(r.log_date, r.log_hour) for r in with_log_time(df, "ts", "America/Los_Angeles").collect()]
    assert got == [(dt.date(2026, 3, 7), "23"), (dt.date(2026, 3, 8), "03")]
    utc = [(r.log_date, r.log_hour) for r in with_log_time(df, "ts").collect()]
    assert utc == [(dt.date(2026, 3, 8), "07"), (dt.date(2026, 3, 8), "10")]
