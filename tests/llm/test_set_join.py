"""Groups of similar shingle sets against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from shopstream.llm import set_join


def plain_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    size = min(words, len(found))
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if size else set()


def plain_groups(texts, words, percent):
    sets, group = [plain_set(t, words) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.fixture(scope="module")
def texts():
    """Families of texts of 1 to 120 words with zero to a few words changed, and texts without words."""
    rng, made = random.Random(5), [None, "", " \n ", "One", "one", "é É", "É é", "a b c", "A  b\tc", "same " * 50]
    for size in (5, 9, 10, 11, 13, 16, 18, 21, 26, 40, 80, 120):
        for _ in range(3):
            family = [f"w{rng.randrange(500)}" for _ in range(size)]
            for _ in range(9):
                copy = list(family)
                for _ in range(rng.randrange(1 + size // 12 + 1)):
                    at = rng.choice([0, 1, len(copy) - 1, rng.randrange(len(copy))])
                    copy[at:at + rng.randrange(2)] = rng.choice([[], ["new"], [f"w{rng.randrange(500)}"]])
                made.append(" ".join(copy))
    return made


@pytest.mark.parametrize("percent, max_paired, block", [(85, 128, 1024), (85, 2, 4), (60, 4, 1024)])
def test_groups_equal_comparison_of_all_pairs(spark, texts, monkeypatch, percent, max_paired, block):
    monkeypatch.setattr(set_join, "MAX_PAIRED", max_paired)
    monkeypatch.setattr(set_join, "BLOCK_SETS", block)
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id int, keys string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_documents(docs, 4, percent).collect()}
    assert got == plain_groups(texts, 4, percent)


def test_light_sets_meet_whatever_the_boundary(texts):
    """Two similar sets share a key for every choice of the boundary between light and heavy sets."""
    counts = np.zeros(set_join.CELLS, np.int32)
    sets = [s for s in (set_join.shingle_set((t or "").encode(), 4) for t in texts) if 0 < s.size < 40]
    for light in (0, 8, 12, 15):
        keys = [set(set_join.meeting_points(s, counts, light, 85).tolist()) for s in sets]
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                common = len(np.intersect1d(a, b))
                if 100 * common >= 85 * (len(a) + len(b) - common):
                    assert keys[i] & keys[j]


def test_boundary_follows_the_cost():
    sizes = np.zeros(set_join.MAX_LIGHT + 1, int)
    sizes[9] = 1000
    assert set_join.light_boundary(sizes, 50, 85) >= 9
    sizes[24] = 10 ** 6
    assert set_join.light_boundary(sizes, 0.1, 85) < 24


def test_repeated_rows_null_ids_and_no_rows(spark):
    long = " ".join(map(str, range(60)))
    rows = [(5, long), (5, long), (None, long + " end"), (None, "alone"), (7, "x " + long), (8, None)]
    got = set_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(5, 57, 5), (5, 57, 5), (None, 58, 5), (None, 1, None), (7, 58, 5), (8, 0, 8)]))
    assert set_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
