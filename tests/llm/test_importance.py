"""Importance resampling against a plain re-computation, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstream.llm import importance

ODD = [None, "", " .,; ", "one", "A b", "x" * 63 + " b " + "Y" * 64 + " c d " + "z" * 200 + " q r s", "é" * 40 + " a Straße b"]


def plain_features(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return [zlib.crc32(b" ".join(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def checksums(text):
    return [int(c) for _, found in importance.feature_checksums((text or "").encode()) for c in found]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + [" ".join(rng.choice("red green blue Tea pot, 42 über sugar".split()) for _ in range(rng.randrange(60))) for _ in range(300)]


def test_checksums_of_word_runs(texts):
    for text in [*texts, "word " * 300_000 + "end"]:  # the last is read in pieces
        assert Counter(checksums(text)) == Counter(plain_features(text))


def test_draw_equals_plain_version(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string, weight int").repartition(5)
    target = spark.createDataFrame([("blue tea pot",), (None,), ("sugar 42",)], "text string")
    got = importance.draw(importance.weigh(docs, importance.bucket_gains(docs, target, 100)), percent=20)
    assert set(got.columns) == {*docs.columns, "n_words", "n_features", "score"}

    count = lambda texts: Counter(c % 100 for t in texts for c in plain_features(t))
    s, t = count(texts), count(["blue tea pot", "sugar 42"])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100))))
    want, order = {}, []
    for i, text in enumerate(texts):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(c % 100) for c in plain_features(text))
        want[i] = [weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        if len(re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())) >= 20:
            order.append((-want[i][1], i))
    for rank, (_, i) in enumerate(sorted(order)[:20 * len(order) // 100]):
        want[i][2] = rank + 1
    assert {r.doc_id: [r.weight, r.score, r.rank] for r in got.collect()} == want


def test_ties_repeated_rows_and_null_ids(spark):
    rows = [(i // 2 if i < 90 else None, 25, 7) for i in range(100)]
    got = importance.draw(spark.createDataFrame(rows, "doc_id long, n_words long, score long"), percent=95)
    ranks = sorted((r["rank"], r.doc_id) for r in got.collect() if r["rank"])
    assert ranks == [(i + 1, i // 2 if i < 90 else None) for i in range(95)]


def test_kth_highest_widens_a_bracket_that_misses(spark):
    scores = spark.range(5000).select(F.pow(F.col("id") % 100, 3).cast("long").alias("score"))
    for k in (1, 49, 51, 2500, 5000):
        assert importance.kth_highest(scores, k, 5000, margin=1e-9) == (99 - (k - 1) // 50) ** 3


def test_nothing_to_draw_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw(importance.weigh(docs, importance.bucket_gains(docs, docs))).count() == 0
