"""The summarised results over a folder of tables, and every stage of the corpus pipeline, against plain re-computations."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shopstream.llm import personal_data, queries
from tests.llm.test_set_join import plain_groups
from tests.llm.test_texts import path, plain_components, plain_fingerprint, plain_hits, plain_statistics
from tests.llm.test_warc import expected

digest = lambda text: sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return {r.doc_id: r.text for r in queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()}


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(df.columns[0], *columns).collect()}


def test_line_rules(spark, data_dir, texts):
    got = by_id(queries.cleaned_documents(spark, data_dir), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in texts.items():
        counts = plain_statistics(text)
        assert got[i][:5] == counts and got[i][5] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and not (got[i][5] and got[i][6])


@pytest.mark.parametrize("query, folds, fold", [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)])
def test_learned_scores(spark, data_dir, texts, query, folds, fold):
    got = by_id(query(spark, data_dir), "held_out", "score", "predicted")
    assert got.keys() == texts.keys()
    for i, (held_out, score, predicted) in got.items():
        assert held_out == (zlib.crc32(str(i).encode()) % folds == fold) and 0 <= score <= 1 and predicted == (score >= 0.3)


def test_similar_documents(spark, data_dir, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_components(set(prints.values()))
    first = {g: min(i for i, fp in prints.items() if groups[fp] == g) for g in set(groups.values())}
    assert by_id(queries.similar_documents(spark, data_dir), "fingerprint", "component_id") == {
        i: (f"{fp:016x}", first[groups[fp]]) for i, fp in prints.items()}


def test_documents_alike(spark, data_dir, texts):
    ids = sorted(texts)
    want = plain_groups([texts[i] for i in ids], 4, 85)
    assert by_id(queries.documents_alike(spark, data_dir), "n_shingles", "component_id") == {
        ids[k]: (n, ids[group]) for k, (n, group) in want.items()}


def test_personal_data(spark, data_dir, texts):
    got = by_id(queries.personal_data_spans(spark, data_dir), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    for i, text in texts.items():
        spans = personal_data.find_spans(text or "")
        written = [f"{kind}:{a}:{b}" for a, kind, b in spans]
        common = [s for s in written if s.split(":")[0] in personal_data.KINDS[:4]]
        counts = tuple(sum(kind == k for _, kind, _ in spans) for k in personal_data.KINDS[:4])
        assert got[i] == (*counts, digest(",".join(common)), ",".join(written))


def without_shared_lines(texts):
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", re.sub("[A-Z]+", lambda m: m[0].lower(), line))
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    found = Counter(k for ls in lines.values() for k in {key(x) for x in ls})
    return {i: (len(ls), [x for x in ls if not key(x) or found[key(x)] < 10]) for i, ls in lines.items()}


def test_frequent_lines(spark, data_dir, texts):
    assert by_id(queries.documents_without_frequent_lines(spark, data_dir), "n_lines", "n_dropped", "kept_sha256") == {
        i: (n, n - len(kept), digest("\n".join(kept))) for i, (n, kept) in without_shared_lines(texts).items()}


def test_tokens(spark, data_dir, texts):
    words, pieces = (Tokenizer.from_file(path(f)) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    counts = by_id(queries.document_token_counts(spark, data_dir), "n_bytes", "n_tokens", "over_limit")
    encoded = by_id(queries.encoded_documents(spark, data_dir), "n_tokens", "ids_sha256", "decoded_sha256")
    for i, text in texts.items():
        n, ids = len(words.encode(text or "", add_special_tokens=False).ids), pieces.encode(text or "", add_special_tokens=False).ids
        assert counts[i] == (len((text or "").encode()), n, n > 2048)
        assert encoded[i] == (len(ids), digest(",".join(map(str, ids))), digest(pieces.decode(ids, skip_special_tokens=False)))


def test_archived_pages(spark, data_dir):
    pages = queries.table(spark, data_dir, "pages").select("page_id", "url", "html").collect()
    assert sorted(map(tuple, queries.archived_pages(spark, data_dir).collect()), key=str) == expected(pages)


def test_benchmark_contamination(spark, data_dir, texts):
    items = [tuple(r) for r in queries.table(spark, data_dir, "benchmark").select("item_id", "text").collect()]
    got = by_id(queries.benchmark_contamination(spark, data_dir), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    for i, text in texts.items():
        n_words, n_hit, found = plain_hits(text, items)
        assert got[i] == (n_words, n_hit, len(found), digest(",".join(found)), n_hit > 0)


def test_pipeline_stages(spark, data_dir, texts):
    """Each stage keeps what it should of what its predecessor kept, with all columns; the last one encodes."""
    docs = queries.table(spark, data_dir, "documents")
    items = [tuple(r) for r in queries.table(spark, data_dir, "benchmark").select("item_id", "text").collect()]
    kept = lambda df: {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}
    before = texts
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, corpus_pipeline.stored(stage(spark, docs, data_dir), f"test-{name}")
        after = kept(docs)
        assert docs.columns == columns and after and docs.where(F.length("text") != F.col("n_chars")).isEmpty()
        if name == "quality":
            good = by_id(queries.quality_scores(spark, data_dir), "predicted")
            assert after == {i: t for i, t in before.items() if good[i] == (1,)}
        elif name == "shared_lines":
            assert after == {i: "\n".join(lines) for i, (_, lines) in without_shared_lines(before).items()}
        elif name == "near_copies":
            prints = {i: plain_fingerprint(t) for i, t in before.items()}
            groups = plain_components(set(prints.values()))
            first = {min(i for i, fp in prints.items() if groups[fp] == g) for g in set(groups.values())}
            assert after == {i: before[i] for i in first}
        else:
            assert after == {i: t for i, t in before.items() if not plain_hits(t, items)[1]}
        before = after
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    got = by_id(corpus_pipeline.encode(spark, docs, data_dir), "n_tokens", "token_ids")
    assert {i: ids for i, (_, ids) in got.items()} == {i: library.encode(t, add_special_tokens=False).ids for i, t in before.items()}
