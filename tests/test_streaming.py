"""Streaming jobs on small made-up landing files: restart from checkpoints, replays, late rows."""

from __future__ import annotations

import datetime as dt

from shopstream.operators import activity, applogs
from shopstream.schemas import RAW_TABLES
from shopstream.streaming import jobs

T = 1597744800000  # 2020-08-18 10:00:00 UTC
ONCE = {"availableNow": True}


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_TABLES["app_log_lines"]).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}"
    )


def stream_of(spark, folder):
    return spark.readStream.schema(RAW_TABLES["app_log_lines"]).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


def test_dau_stream_keeps_the_earliest_start_across_restarts(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/dau", f"{scratch}/ckpt"
    # Made-up start-ups: batch 1 has t+9 s and t+5 s, batch 2 has t+1 s for the same device.
    first = [(1, T + 9000, '{"mid":"a","type":"startup"}'), (2, T + 5000, '{"mid":"a","type":"startup"}'),
             (3, T, '{"mid":"b","type":"startup"}')]
    land(spark, landing, "f1", first)
    jobs.start_dau(stream_of(spark, landing), table, ckpt, trigger=ONCE).awaitTermination()
    second = [(4, T + 1000, '{"mid":"a","type":"startup"}'), (2, T + 5000, '{"mid":"a","type":"startup"}'),
              (5, T + 86_400_000, '{"mid":"a","type":"startup"}')]
    land(spark, landing, "f2", second)
    jobs.start_dau(stream_of(spark, landing), table, ckpt, trigger=ONCE).awaitTermination()
    got = sorted((r.log_date, r.mid, r.line_id) for r in jobs.read_dau(spark, table).collect())
    assert got == [(dt.date(2020, 8, 18), "a", 4), (dt.date(2020, 8, 18), "b", 3), (dt.date(2020, 8, 19), "a", 5)]
    batch_rows = activity.first_per_device_day(
        applogs.startup_logs(spark.createDataFrame(first + second, RAW_TABLES["app_log_lines"])))
    assert sorted((r.log_date, r.mid, r.line_id) for r in batch_rows.collect()) == got


def test_ingest_stream_drops_replayed_lines(spark, scratch):
    landing = f"{scratch}/landing"
    # Made-up bodies, one not JSON.
    land(spark, landing, "f1", [(1, T, '{"mid":"a","type":"startup","ts":5}'), (2, T, "not json")])
    jobs.start_log_ingest(stream_of(spark, landing), f"{scratch}/out", f"{scratch}/ckpt", trigger=ONCE).awaitTermination()
    land(spark, landing, "f2", [(1, T, '{"mid":"a","type":"startup","ts":5}'), (3, T + 1, '{"mid":"b"}')])
    jobs.start_log_ingest(stream_of(spark, landing), f"{scratch}/out", f"{scratch}/ckpt", trigger=ONCE).awaitTermination()
    got = sorted((r.line_id, r.topic) for r in jobs.read_ingested(spark, f"{scratch}/out").collect())
    assert got == [(1, "start"), (3, "event")]
    assert [r.line_id for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [2]
    archived = spark.read.text(f"{scratch}/out/archive").collect()
    assert len(archived) == 2


def test_compacting_a_stream_table_keeps_its_rows(spark, scratch):
    from shopstream.plans.maintenance import compact_stream_table

    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/dau", f"{scratch}/ckpt"
    land(spark, landing, "f1", [(1, T + 9000, '{"mid":"a","type":"startup"}'), (2, T, '{"mid":"b","type":"startup"}')])
    jobs.start_dau(stream_of(spark, landing), table, ckpt, trigger=ONCE).awaitTermination()
    land(spark, landing, "f2", [(3, T + 1000, '{"mid":"a","type":"startup"}')])
    jobs.start_dau(stream_of(spark, landing), table, ckpt, trigger=ONCE).awaitTermination()
    before = sorted(map(tuple, jobs.read_dau(spark, table).collect()))
    compact_stream_table(spark, "dau", table, version=1)
    assert sorted(map(tuple, jobs.read_dau(spark, table).collect())) == before
    land(spark, landing, "f3", [(4, T + 500, '{"mid":"a","type":"startup"}')])
    jobs.start_dau(stream_of(spark, landing), table, ckpt, trigger=ONCE).awaitTermination()
    assert {r.mid: r.line_id for r in jobs.read_dau(spark, table).collect()} == {"a": 4, "b": 2}


def test_quarantine_keeps_unreadable_lines_and_parses_each_body_once(spark, scratch):
    # Made-up bodies: readable ones, some without a device, and damaged or foreign text.
    bodies = {'{"mid":"a"}': None, '{"mid":7}': None, '{"mid":{}}': None, '{"mid":" "}': None, '{"mid":"","mid":"a"}': None,
              '{"mid":""}': "no_mid", '{"mid":null}': "no_mid", '{"uid":"1"}': "no_mid", "{}": "no_mid", '{"mid":"a","mid":""}': "no_mid",
              '{"mid":"a"': "not_json", "text": "not_json", "": "not_json", '[{"mid":"a"}]': "not_json", "{'mid':'a'}": "not_json",
              '{"mid":"a"},{"mid":"b"}': "not_json", '{"mid":"a"} x': "not_json", "null": "not_json", None: "not_json"}
    rows = [(i, T, body) for i, body in enumerate(bodies)]
    land(spark, f"{scratch}/landing", "f1", [*rows, rows[5]])
    query = jobs.start_log_quarantine(stream_of(spark, f"{scratch}/landing"), f"{scratch}/rejects", f"{scratch}/ckpt", trigger=ONCE)
    query.awaitTermination()
    got = [(r.line_id, r.reason, r.body) for r in spark.read.parquet(f"{scratch}/rejects").collect()]
    want = [(i, bodies[body], body) for i, _, body in [*rows, rows[5]] if bodies[body]]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert query._jsq.explainInternal(False).count("from_json") == 1
