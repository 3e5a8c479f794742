"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shopstream.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_apart(word, w))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        rows[word] = [form, n, len(near), counts[form] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row.insert(1, root)
    return {w: tuple(r) for w, r in rows.items()}


@pytest.fixture(scope="module")
def counts():
    """Words around a few stems, with repeated letters, other alphabets' letters, chains of forms and ties."""
    rng = random.Random(3)
    words = {"aaaaaaaa": 1000, "aaaaaaa": 100, "aaaaaab": 10, "aaaaabb": 1, "aaaabbb": 10, "straßen": 5, "strasen": 60, "strazen": 60, "x" * 300: 4, "x" * 299: 50}
    for stem in ("committee", "Ångström", "separate", "calendar"):
        for _ in range(150):
            w = list(stem)
            for _ in range(rng.randrange(3)):
                i = rng.randrange(len(w))
                w[i:i + rng.randrange(2)] = rng.choice(["", "a", "é", "z", w[i]])
            words["".join(w)] = rng.choice([1, 2, 3, 30, 400])
    return words


@pytest.mark.parametrize("max_blocks", [spelling.MAX_BLOCKS, 40])
def test_near_words(spark, counts, max_blocks):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    got = Counter(tuple(r) for r in spelling.near_words(words, max_blocks).collect())
    assert got == Counter((a, counts[a], b, counts[b]) for a in counts for b in counts if one_apart(a, b))


def test_forms_and_roots(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r[0]: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()} == plain_variants(counts)


def test_word_counts(spark, monkeypatch):
    texts = [None, "", "short WORDS only", "Calendar CALENDAR, calendar2calendar Éclairs éclairs", "x" * 40 + " separate" * 30, "separate"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or ""))
    for piece in (spelling.PIECE, 50):
        monkeypatch.setattr(spelling, "PIECE", piece)
        assert dict(map(tuple, spelling.word_counts(docs).collect())) == {w: n for w, n in want.items() if n > 1}


def test_no_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.word_counts(none)).count() == 0
