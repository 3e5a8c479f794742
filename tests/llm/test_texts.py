"""Text operators against plain re-computations, on texts made up to be awkward."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopstream.llm import line_index, line_rules, personal_data, simhash, token_counts, tree_bpe, winnowing

SPACE = r"[^\x20\x09-\x0D]+"
PROSE = "The quick brown fox went over the lazy dog, and nobody saw where it slept that night. "

#: Invented texts: blank, odd white space, non-ASCII, special strings, one very long word and repeated passages.
TEXTS = [
    None, "", "   \n\t ", "one", "Two words", "a b c a b c a b", "\x1c\x1d!\x1c!\x85 x  y  z",
    "ÀÉ İstanbul K Σίσυφος ΣΑΣ ́abc", "<|endoftext|> x<|endoftext|>y <|startoftext|>", "it's they'll 'S 're''re",
    "ab" * 9000, " " * 5000 + "x" + "\n" * 3000, PROSE * 3, PROSE.upper() * 3, "😀é" * 3000, "!!!'s" * 2500, "1234 5" * 2000,
    "Home | About | Contact\n" + PROSE * 5 + "\nAll rights reserved.\n" + PROSE, "\n".join(["same line"] * 5 + [" SAME LINE\t"]),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts as documents with a repeated row, a null id, and columns named like results."""
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(3, "one", 1, "x"), (None, "one", 1, "x"), (3, "Other text", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, score string").repartition(3)


def by_text(df, *columns):
    return {r.text: tuple(r[c] for c in columns) for r in df.select("text", *columns).collect()}


def plain_statistics(text):
    text = text or ""
    words = re.findall(SPACE, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(hit))


def test_line_rules(docs):
    got = line_rules.clean_lines(docs)
    assert got.count() == docs.count() and got.columns[:3] == ["doc_id", "text", "n_words"]
    found = by_text(got, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept")
    for text in TEXTS:
        *counts, clean, failed, kept = found[text]
        assert tuple(counts) == plain_statistics(text), text
        assert failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and not (failed and kept)
    assert found[TEXTS[17]][5] == PROSE * 5 + "\n" + PROSE


def test_line_rules_keep_prose_and_reject_noise():
    prose = " ".join(f"Sentence {i} tells of river{i} and hill{i}, quietly." for i in range(30))
    noise = " ".join(f"WORD{i}!!" for i in range(80))
    assert [r[-1] for r in line_rules.judge([prose.encode(), noise.encode(), (prose + "\n" + noise * 3).encode()])] == [True, False, False]


@given(st.text(alphabet="1204.@+- ()a_b,\néZ", max_size=60))
@settings(max_examples=1500, deadline=None)
def test_personal_data_equals_patterns(text):
    digits = lambda m: sum(c.isdigit() for c in m)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= digits(m) <= 19 and personal_data.luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= digits(m) <= 15),
    }
    want = {(m.start(), k, m.end()) for k, (p, ok) in checks.items() for m in re.finditer(p, text) if ok(m[0])}
    assert {s for s in personal_data.find_spans(text) if s[1] in checks} == want


def test_personal_data_kinds():
    # Made-up credentials and contacts.
    text = "Card 4111 1111 1111 1111, password=ab12cd34ef, see https://joe:pw1@host.example/x or write to a.b@c.example.org."
    found = [(k, text[a:b]) for a, k, b in personal_data.find_spans(text)]
    assert found == [("card", "4111 1111 1111 1111"), ("account", "ab12cd34ef"), ("login", "https://joe:pw1@host.example"),
                     ("email", "pw1@host.example"), ("email", "a.b@c.example.org")]
    assert not personal_data.find_spans("The account of a token gesture in 1984 was told on page 12 of volume 3.")
    assert personal_data.luhn("79927398713") and not personal_data.luhn("79927398710")


@pytest.mark.parametrize("text, value", [  # Made-up numbers and credentials; the IBANs are the usual examples.
    ("IBAN: DE89 3704 0044 0532 0130 00", "DE89 3704 0044 0532 0130 00"),
    ("account number GB82-WEST-1234-5698-7654-32, thanks", "GB82-WEST-1234-5698-7654-32"),
    ("IBAN DE89370400440532013000 and more", "DE89370400440532013000"),
    ("IBAN: DE89 3704 0044 0532 0130 01", None),
    ("IBAN: DE89 3704 0044 0532 0130", None),
    ("SSN: 123 45 6789", "123 45 6789"),
    ("account number: 1234 5678 90", "1234 5678 90"),
    ("account 12345678 3.5 percent", "12345678"),
    ("passport: AB 1234567", "AB 1234567"),
    ("account no12345", "no12345"),
    ("password: S3cret!pass", "S3cret!pass"),
    ('{"password": "my 1st, word", "user": 1}', "my 1st, word"),
    ("{'token':12345678,'user':'b'}", "12345678"),
    ("secret token=ab12!cd34.", "ab12!cd34"),
])
def test_announced_values_are_whole(text, value):
    found = [text[a:b] for a, kind, b in personal_data.find_spans(text) if kind == "account"]
    assert found == [value] * (value is not None)


def test_addresses_with_very_long_numbers():
    zeros = "0" * 5000
    assert [s[:2] for s in personal_data.find_spans(f"{zeros}1.2.3.{zeros}")] == [(0, "ip")]
    assert not [s for s in personal_data.find_spans(f"{'9' * 5000}.2.3.4") if s[1] == "ip"]


def test_personal_data_frame(docs):
    got = personal_data.find_personal_data(docs)
    assert got.count() == docs.count()
    assert by_text(got, "n_email", "kinds")[None] == (0, [])


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_library(docs):
    got = by_text(token_counts.count_tokens(docs, path("word_bpe_49k.json"), limit=100), "n_bytes", "n_tokens", "over_limit")
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    for text in TEXTS:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[text] == (len((text or "").encode()), n, n > 100), (text or "")[:50]


AWKWARD = st.lists(st.sampled_from([*"ab ' s\n\t1!é", "😀", "\xa0", "\x1c", "<|endoftext|>", "the", " and", "'ll", "  ", "aaaa"]),
                   max_size=120).map("".join)


@given(AWKWARD)
@settings(max_examples=1500, deadline=None)
def test_tree_encoding_equals_library(text):
    small = tree_encoder()
    want = small.tokenizer.encode(text, add_special_tokens=False).ids
    assert small.encode([text, text + text])[0].tolist() == want
    assert small.decode(want) == text == small.tokenizer.decode(want, skip_special_tokens=False)


@cache
def tree_encoder():
    """An encoder with tiny leaves and windows, so that short texts are joined many times."""
    return tree_bpe.TreeEncoder(path("byte_bpe_50k.json"), 24, 12)


def test_round_trip_of_texts(docs):
    encoded = tree_bpe.encode_text(docs, path("byte_bpe_50k.json"))
    got = by_text(encoded.withColumn("back", tree_bpe.decode_ids("token_ids", path("byte_bpe_50k.json"))), "token_ids", "back")
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for text in TEXTS:
        assert got[text] == (library.encode(text or "", add_special_tokens=False).ids, text or ""), (text or "")[:50]


def plain_fingerprint(text, size=3):
    import xxhash
    words = re.findall(SPACE, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in TEXTS:
        assert simhash.fingerprint(text and text.encode(), 3) % 2 ** 64 == plain_fingerprint(text)


def test_covering_masks_cover_every_small_difference():
    rng = random.Random(1)
    for free in (2 ** 64 - 1, rng.getrandbits(64)):
        bits = [i for i in range(64) if free >> i & 1]
        masks = simhash.covering_masks(free, 3)
        assert all(m & ~free == 0 for m in masks)
        for _ in range(3000):
            difference = sum(1 << b for b in rng.sample(bits, 3))
            assert any(m & difference == 0 for m in masks)


def plain_components(numbers, distance=3):
    label = {n: n for n in numbers}
    while True:
        new = {a: min(label[b] for b in numbers if ((a ^ b) % 2 ** 64).bit_count() <= distance) for a in numbers}
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("max_bucket", [3, 1024])
def test_links_between_fingerprints(spark, max_bucket):
    """Chains of close fingerprints, far ones, and buckets so full that they are split."""
    rng = random.Random(5)
    numbers = {0, -1, 1 << 62}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 4, 12])):
            numbers.add(simhash.signed(at))
            for _ in range(rng.choice([1, 3, 5])):
                at ^= 1 << rng.randrange(64)
    from shopstream.llm.components import components
    links = simhash.links_between(spark.createDataFrame([(n,) for n in numbers], "fp long"), 3, max_bucket)
    got = {r.node: r.component for r in components(links).collect()}
    assert {n: got.get(n, n) for n in numbers} == plain_components(numbers)


def test_near_duplicate_groups(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    texts = docs.select("doc_id", "text").collect()
    prints = [(r.doc_id, simhash.signed(plain_fingerprint(r.text))) for r in texts]
    groups = plain_components({fp for _, fp in prints})
    smallest = {g: min(i for i, fp in prints if groups[fp] == g and i is not None) for g in groups.values()}
    want = sorted((i is None, i or 0, f"{fp % 2 ** 64:016x}", smallest[groups[fp]]) for i, fp in prints)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint, r.component_id) for r in rows) == want
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_frequent_lines(spark, docs):
    lines = ["Shared line", "  shared LINE \t", "rare", "", "É", "é"]
    rows = [(i, "\n".join([lines[i % 2], f"own {i}", "", *(["É"] if i < 6 else ["é"]), *(["rare", "rare"] if i < 9 else [])]), "k")
            for i in range(12)] + [(None, None, "k"), (1, "", "k")]
    made = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = sorted(line_index.drop_frequent_lines(made, min_docs=10).select("doc_id", "text", "n_lines", "n_dropped").collect(), key=str)

    def without(text):
        parts = (text or "").split("\n")
        kept = [p for p in parts if p.strip().lower() != "shared line"]
        return "\n".join(kept), len(parts), len(parts) - len(kept)

    assert [tuple(r) for r in got] == sorted(((i, *without(t)) for i, t, _ in rows), key=lambda r: str(got[0].__class__(doc_id=r[0], text=r[1], n_lines=r[2], n_dropped=r[3])))
    assert line_index.drop_frequent_lines(docs.limit(0)).count() == 0
    assert line_index.drop_frequent_lines(docs).columns == [*docs.columns, "n_lines", "n_dropped"]


def test_a_block_counts_each_line_once(spark):
    same = spark.range(0, 60, 1, 6).selectExpr("id AS doc_id", "'shared line' AS text")
    rows = line_index.lines_by_block(same, 2).collect()
    assert sorted(r.block for r in rows) == [0, 1] and sum(r.n for r in rows) == 60


def test_line_index_finds_all_keys_and_no_others():
    import numpy as np
    rng = np.random.default_rng(3)
    keys = np.unique(rng.integers(-2 ** 63, 2 ** 63 - 1, 50_000))
    counts = np.arange(len(keys)) + 1
    index = line_index.LineIndex.build(keys, counts)
    assert len(index.counts) == len(keys) == sum(t.sum() for t in index.taken)
    assert (index.count(keys) == counts).all()
    assert not index.count(rng.integers(-2 ** 63, 2 ** 63 - 1, 50_000)).any()


def plain_hits(text, items, size=10):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        n = min(size, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("short_items", [False, True])
def test_benchmark_hits(spark, short_items):
    rng = random.Random(11)
    vocabulary = ["the", "THE", "of", "É", "é", "x1", "K", "k", "zebra", "sun"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.randrange(10, 40))) for i in range(15)] + [(10, None), (11, "... !")]
    items += [(90, "zebra Zebra zebra"), (91, "sun sun x1 x1 sun"), (91, "of " * 8)] if short_items else []
    rows = [(i, text(rng.randrange(0, 60))) for i in range(40)]
    for i, (item_id, item) in enumerate(items[:15]):
        w = item.split()
        at = rng.randrange(len(w) - 8)
        rows.append((100 + i, text(7) + " " + " ".join(w[at:at + rng.choice([9, 10, 14])]).upper() + " " + text(9)))
    rows += [(None, items[0][1]), (None, None), (1, items[1][1]), (1, items[1][1]), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    totals, hits = winnowing.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    same = totals.doc_id.eqNullSafe(hits.doc_id) & (totals.text_hash == hits.text_hash)
    got = [(r[0], r[1], r[2] or 0, r[3] or []) for r in
           totals.join(hits, same, "left").select(totals.doc_id, "n_words", "n_hit", "item_ids").collect()]
    assert sorted(got, key=str) == sorted(((i, *plain_hits(t, items)) for i, t in rows), key=str)
    clean = winnowing.remove_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.count() == sum(plain_hits(t, items)[1] == 0 for _, t in rows)


def test_benchmark_hits_do_not_depend_on_what_follows_a_word(spark):
    item = "the ten words of this small benchmark item end with \u0391\u03a3"
    docs = spark.createDataFrame([(1, item + "'\u0392 and more"), (2, item + " and more")], "doc_id long, text string")
    hits = winnowing.benchmark_hits(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))[1]
    assert sorted((r.doc_id, r.n_hit) for r in hits.collect()) == [(1, 11), (2, 11)]


def test_no_benchmark_items(spark, docs):
    totals, hits = winnowing.benchmark_hits(docs, spark.createDataFrame([], "item_id long, text string"))
    assert totals.count() == docs.count() and hits.count() == 0


@pytest.mark.parametrize("cue", ["secret_", "account_", "passwd-", "iban_secret_", "token ", "account: ", "apikey\"", "a@", "+1 "])
def test_personal_data_takes_linear_time(cue):
    """A megabyte that is nothing but cues, made up to be slow to read."""
    start = time.perf_counter()
    personal_data.find_spans(cue * (1_000_000 // len(cue)))
    assert time.perf_counter() - start < 3
