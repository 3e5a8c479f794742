"""Web archives: round trip, revisits and damage."""

from __future__ import annotations

import hashlib
import io
import random

import pytest
import zstandard

from shopstream.llm import warc
from shopstream.llm.frames import stored

LONG = "<p>the same long page</p>" * 60

#: Invented pages: null and empty payloads, short and long copies, repeated rows and a line break in an address.
PAGES = [(i, f"http://site.example/{i}", f"<html>{i} {'x' * i}</html>") for i in range(300)] + [
    (400, "http://a.example", LONG), (402, "http://b.example/ü\r\nX: 1", LONG), (401, None, LONG), (402, "http://b.example", LONG),
    (None, "http://c.example", LONG), (500, "", None), (501, "http://d.example", ""), (502, "u", "short"), (503, "u", "short"),
    (600, "u", "é" * 500), (601, "u", "é" * 500), (None, None, "y" * 2000), (None, None, "y" * 2000),
]


def expected(pages):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same = [i for i, _, h in pages if (h or "").encode() == payload and i is not None]
        holder = max(same, default=None) if len(payload) >= 1000 else page_id
        revisit = holder is not None and holder != page_id
        rows.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", holder if revisit else None))
    return sorted(rows, key=str)


@pytest.mark.parametrize("pages", [PAGES, PAGES[:3], []])
def test_round_trip(spark, scratch, pages):
    made = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    archives = stored(warc.write_archives(warc.page_records(made), scratch), "test-archives")
    records = warc.read_archives(archives)
    got = records.select(warc.page_id_of("record_id"), "payload_bytes", "payload_digest", "record_type", warc.page_id_of("refers_to"))
    assert sorted(map(tuple, got.collect()), key=str) == expected(pages)
    payloads = sorted(bytes(r.payload) for r in records.where("record_type = 'response'").collect())
    assert payloads == sorted((h or "").encode() for (_, _, h), e in
                              zip(sorted(pages, key=lambda p: str((p[0], len((p[2] or "").encode()), hashlib.sha1((p[2] or "").encode()).hexdigest()))), expected(pages))
                              if e[3] == "response")


def test_damage_is_noticed():
    record = warc.format_record(7, "http://x.example", b"payload", hashlib.sha1(b"payload").hexdigest(), None, "2026-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"payload"
    for damaged in (record.replace(b"payload", b"pay1oad"), record[:-1], record.replace(b"WARC-Date", b"Date"), b"HTTP" + record):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_frames_are_read_one_by_one():
    rng = random.Random(2)
    contents = [rng.randbytes(rng.choice([0, 10, 100_000])) for _ in range(20)]
    dictionary = warc.train_dictionary(contents[:3])
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    data = b"".join(map(compressor.compress, contents))
    assert list(warc.frames(io.BytesIO(data), dictionary)) == contents
    with pytest.raises(ValueError):
        list(warc.frames(io.BytesIO(data[:-1]), dictionary))
