"""Spelling variants: words of a collection that differ by one letter, and the common form each one stands for.

Comparing all words of a vocabulary is out of the question, and so is sending
every possible edit of every word through a join.  So the vocabulary is put
into blocked Bloom filters, one per word length; a worker generates the edits
of its words as hashes, many at a time, and looks each up in one 64-bit block.
Only edits that pass become rows, and an exact join with the vocabulary removes
those that passed by chance.

A filter grows with the vocabulary.  Its blocks are therefore broadcast in
parts of bounded size, one pass over the words for each part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.frames import stored, values

LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a worker counts before it passes them on.
MAX_COUNTED = 300_000
PIECE = 1_000_000
#: 64-bit blocks: one for every four words of a length; at most so many (16 MB) are broadcast at a time.
WORDS_A_BLOCK = 4
MAX_BLOCKS = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, letters: str = LETTERS, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the runs of ``letters`` in the column ``text`` of at least ``min_length``, with A-Z lower-cased.

    Every text is read whole; null has no words.  Runs found fewer than
    ``min_count`` times in all texts together are left out.
    """
    run = re.compile(f"[{letters}]{{{min_length},}}")
    piece = re.compile(f"(?s).{{1,{PIECE}}}[{letters}]*")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in values(batch.column(0)):
                text = (text or b"").lower().decode()  # for bytes: ASCII letters only
                for part in [text] if len(text) <= PIECE else (m.group() for m in piece.finditer(text)):
                    counts.update(run.findall(part))
                    if len(counts) > MAX_COUNTED:
                        yield rows(counts)
                        counts.clear()
        yield rows(counts)

    found = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def beginnings(codes: np.ndarray) -> np.ndarray:
    """Column i: the hash of a word's first i letters, a polynomial in ``BASE``; the last column hashes whole words."""
    hashes = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        hashes[:, i + 1] = hashes[:, i] * BASE + codes[:, i]
    return hashes


def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, its four bits) of each hash in a filter of ``blocks`` blocks."""
    mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros_like(mixed)
    for k in range(4):
        bits |= np.uint64(1) << (mixed >> np.uint64(6 * k) & np.uint64(63))
    return (mixed >> np.uint64(24)) % np.uint64(blocks), bits


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, list[str]]]:
    """(row numbers, words) for every length in a column."""
    words = words.to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, [words[i] for i in at]


def filter_blocks(words: DataFrame, blocks: dict[int, int]) -> DataFrame:
    """(length, block, bits): the blocks of the filters over the column ``word``."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, group in by_length(batch.column(0)):
                length = len(group[0])
                block, bits = places(beginnings(letter_codes(group))[:, -1], blocks[length])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), length)), pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))], ["length", "block", "bits"])

    return words.select("word").mapInArrow(rows, "length long, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))


class FilterPart:
    """Every ``parts``-th block of each length's filter, beginning with block ``part``."""

    def __init__(self, rows: pa.Table, blocks: dict[int, int], part: int, parts: int):
        self.sizes, self.part, self.parts = blocks, part, parts
        length, block, bits = (rows.column(i).to_numpy() for i in range(3))
        self.blocks = {n: np.zeros(size // parts + 1, np.uint64) for n, size in blocks.items()}
        for n, held in self.blocks.items():
            of = length == n
            held[block[of] // parts] = bits[of].view(np.uint64)

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Whether words with these hashes may be in this part; false is certain."""
        if length not in self.sizes:
            return np.zeros(hashes.shape, bool)
        block, bits = places(hashes, self.sizes[length])
        block = block.view(np.int64)
        return (block % self.parts == self.part) & (self.blocks[length][block // self.parts] & bits == bits)


def likely_neighbours(words: list[str], letters: np.ndarray, known: FilterPart) -> Iterator[tuple[int, str]]:
    """(word number, edit) for the edits of equally long words that the filter lets pass.

    Edits delete a letter or replace it by a later one: of two words that differ
    by one letter, exactly one becomes the other in this way, and in one way only.
    """
    codes = letter_codes(words)
    size, begin = codes.shape[1], beginnings(codes)
    power = np.uint64(1)
    for i in reversed(range(size)):
        rest = begin[:, -1] - begin[:, i + 1] * power
        last_of_run = codes[:, i] != codes[:, i + 1] if i + 1 < size else np.ones(len(words), bool)
        for w in np.flatnonzero(last_of_run & known.may_hold(begin[:, i] * power + rest, size - 1)).tolist():
            yield w, words[w][:i] + words[w][i + 1:]
        word, letter = np.nonzero(letters > codes[:, i:i + 1])
        hashes = begin[word, -1] + (letters[letter] - codes[word, i]) * power
        passed = known.may_hold(hashes, size)
        for w, c in zip(word[passed].tolist(), letters[letter[passed]].tolist()):
            yield w, words[w][:i] + chr(c) + words[w][i + 1:]
        power = power * BASE


def near_words(words: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` (word, n) that differ by one letter inserted, deleted or replaced.

    Each pair comes in both directions.  ``words`` is read several times: store it first.
    """
    spark = words.sparkSession
    lengths = words.groupBy(F.length("word").alias("length")).count().collect()  # one row per word length
    blocks = {r["length"]: -(-r["count"] // WORDS_A_BLOCK) for r in lengths}
    parts = max(1, -(-sum(blocks.values()) // max_blocks))
    used = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()  # an alphabet
    letters = np.array(sorted(ord(r.letter) for r in used if r.letter), np.uint64)
    filters = stored(filter_blocks(words, blocks), "word-filters") if parts > 1 else filter_blocks(words, blocks)
    passed = None
    for part in range(parts):
        rows = filters.where(F.col("block") % parts == part).toArrow()  # at most about max_blocks
        known = spark.sparkContext.broadcast(FilterPart(rows, blocks, part, parts))

        def probe(batches: Iterable[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, group in by_length(batch.column(0)):
                    found = list(likely_neighbours(group, letters, known.value))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([edit for _, edit in found], pa.string()), *(c.take(pa.array(at[[w for w, _ in found]] if found else [], pa.int64())) for c in batch.columns)],
                        ["near", "word", "n"])

        edits = words.select("word", "n").mapInArrow(probe, "near string, word string, n long")
        passed = edits if passed is None else passed.union(edits)
    pairs = passed.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return stored(pairs.select("word", "n", "near", "near_n"), "near-words").select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms from a word ends; each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        step = stored(roots.join(on, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "word-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) for every word of ``words`` (word, n).

    ``n_near`` counts the words one letter away.  The most frequent of them (ties:
    the first in code-point order) is the word's ``form`` if it is at least
    ``ratio`` times as frequent, which must be over 1; otherwise ``form`` and
    ``form_n`` are null.  ``root`` is where forms lead in the end: the word
    itself if it has none.  ``words`` holds each word once, as ``word_counts``
    returns it.
    """
    words = stored(words, "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    rows = stored(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = last_forms(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
