"""log_ingest against a brute-force reading of every raw line with Python's JSON parser."""

from __future__ import annotations

import json

from shopstream.operators import applogs
from shopstream.plans import batch
from shopstream.schemas import RAW_TABLES


def _is_object(body):
    try:
        return isinstance(json.loads(body), dict)
    except (TypeError, ValueError):
        return False


def test_stamped_lines_equal_bodies_with_receive_time(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    raw = {r.line_id: (r.received_ms, r.body)
           for r in batch.read_table(spark, data_dir, "app_log_lines").collect()}
    got = {r.line_id: r for r in batch.log_ingest(spark, data_dir, warehouse=scratch).collect()}
    want_ids = {i for i, (_, body) in raw.items() if _is_object(body)}
    assert set(got) == want_ids
    for line_id in want_ids:
        received, body = raw[line_id]
        expected = dict(json.loads(body))
        expected["ts"] = received
        row = got[line_id]
        assert json.loads(row.stamped) == expected
        assert row.ts == received
        assert row.topic == ("start" if expected.get("type") == "startup" else "event")
    quarantined = {r.line_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert quarantined == set(raw) - want_ids
    archived = spark.read.text(f"{scratch}/archive").count()
    assert archived == len(want_ids)


def test_a_filter_on_parsed_lines_does_not_parse_them_again(spark):
    lines = spark.createDataFrame([(1, 0, '{"mid":"a","evid":"coupon"}'), (2, 0, "{}")], RAW_TABLES["app_log_lines"])
    events = applogs.classify_app_logs(lines).where("kind = 'event' AND evid IS NOT NULL")
    assert [r.line_id for r in events.collect()] == [1]
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") + plan.lower().count("jsontostructs") <= 1
