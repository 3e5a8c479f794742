"""Importance resampling: draws the documents that look most like a target collection.

Texts are bags of word runs hashed into buckets.  A bucket's gain compares its
share of the target with its share of the documents; a document's weight is the
sum of its features' gains, looked up in one array.  Adding Gumbel noise to the
weights and taking the highest scores draws without replacement, in proportion
to the exponential of the weights.

The draw needs the score of the last document drawn, not an order of all of
them: a quantile sketch brackets it, exact counts outside the bracket prove or
widen it, and only the scores inside are sorted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.frames import add_per_text, pieces, stored, values

BUCKETS = 10_000
MAX_RUN = 3
#: Letters, digits and everything beyond ASCII, in lower-cased UTF-8.
WORD_BYTE = rb"[0-9A-Za-z\x80-\xff]"
WORDS = re.compile(WORD_BYTE + b"+")
#: Words of at least so many bytes take the slower way through a joined text.
LONG_WORD = 64
#: Half the share of rows that the first bracket spans.
FIRST_MARGIN = 0.001


@cache
def crc_shifts() -> np.ndarray:
    """Entry [n, k, v]: what byte k of a checksum, being v, adds to the checksum once n more bytes follow."""
    table = np.zeros((LONG_WORD + 1, 4, 256), np.uint32)
    for n in range(LONG_WORD + 1):
        zeros = bytes(n)
        nothing = zlib.crc32(zeros)
        table[n] = [[zlib.crc32(zeros, v << 8 * k) ^ nothing for v in range(256)] for k in range(4)]
    return table


def followed(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts joined pairwise, from the checksums of both and the length of the second."""
    shifts = crc_shifts()
    for k in range(4):
        second = second ^ shifts[length, k, first >> 8 * k & 255]
    return second


def feature_checksums(text: bytes | None, max_run: int = MAX_RUN) -> Iterator[tuple[int, np.ndarray]]:
    """(number of words, CRC-32 of every run of up to ``max_run`` words that ends among them), piece by piece."""
    before: list[bytes] = []
    for piece in pieces((text or b"").lower(), WORD_BYTE):
        new = WORDS.findall(piece)
        words = before + new
        runs = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        long = lengths >= LONG_WORD
        lengths = np.where(long, 0, lengths + 1)
        spaced = followed(np.full(len(words), zlib.crc32(b" "), np.uint32), runs, np.maximum(lengths - 1, 0))
        found = [runs[len(before):]]
        for size in range(2, max_run + 1):
            runs = followed(runs[:-1], spaced[size - 1:], lengths[size - 1:])
            for i in {i for at in np.flatnonzero(long).tolist() for i in range(at - size + 1, at + 1) if 0 <= i < len(runs)}:
                runs[i] = zlib.crc32(b" ".join(words[i:i + size]))
            found.append(runs[max(0, len(before) - size + 1):])
        yield len(new), np.concatenate(found)
        before = words[-(max_run - 1):] if max_run > 1 else []


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket; a partition sends one row per bucket at most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in values(batch.column(0)):
                for _, checksums in feature_checksums(text):
                    total += np.bincount(checksums % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio between the target's and the documents' shares of each bucket, one added to each count."""
    s, t = bucket_counts(docs, buckets).astype(float), bucket_counts(target, buckets).astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` (weight plus noise) to every document.

    Texts without words, null included, weigh 0.  The noise depends on the seed
    and doc_id alone, so a rerun draws the same documents; a null id counts as
    empty.  Existing columns of these names are replaced, all others stay.
    """

    def rows(texts: Iterable[bytes | None]) -> Iterator[tuple]:
        for text in texts:
            found = [(n, len(c), int(gains[c % len(gains)].sum())) for n, c in feature_checksums(text)]
            yield tuple(map(sum, zip(*found)))

    weighed = add_per_text(docs, {"n_words": "long", "n_features": "long", "weight": "long"}, rows, as_bytes=True)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number rows 1, 2, ... in an order of all of them, sorted in ranges that no single task has to hold."""
    placed = stored(rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id()), "numbered")
    part, place = F.shiftright(name, 33), F.col(name).bitwiseAND((1 << 33) - 1)
    before, starts = 0, []
    for number, size in sorted(placed.groupBy(part).count().collect()):  # one row per sorted range
        starts.append((number, before))
        before += size
    first = placed.sparkSession.createDataFrame(starts, "range_number long, rows_before long")
    return placed.join(F.broadcast(first), part == F.col("range_number")).withColumn(
        name, F.col("rows_before") + place + 1).select(placed.columns)


def kth_highest(scores: DataFrame, k: int, n: int, margin: float = FIRST_MARGIN) -> int:
    """The k-th highest of the n values in the column ``score``, for 1 <= k <= n."""
    while True:
        shares = [min(max(1 - k / n + side * margin, 0.0), 1.0) for side in (-1, 1)]
        low, high = scores.agg(F.percentile_approx("score", shares, F.lit(10_000))).first()[0]
        if margin >= 1:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < k <= above + inside:
            bracket = numbered(scores.where(F.col("score").between(low, high)).select("score"), [F.desc("score")], "place")
            return bracket.where(F.col("place") == k - above).first()["score"]
        margin *= 8


def draw(weighed: DataFrame, percent: int = 5, min_words: int = 20) -> DataFrame:
    """Add ``rank``: 1, 2, ... by score for the documents drawn, null for the others.

    Of the documents with ``min_words`` words, ``percent`` in a hundred are
    drawn, rounded down: those with the highest scores, ties to the smaller
    doc_id, null ids last.  Repeated rows take part one by one.  ``weighed`` is
    read several times: store it first.
    """
    fit = weighed.where(F.col("n_words") >= min_words)
    n = fit.count()
    k = percent * n // 100
    if not k:
        return weighed.withColumn("rank", F.lit(None).cast("long"))
    high = (F.col("n_words") >= min_words) & (F.col("score") >= kth_highest(fit, k, n))
    ranked = numbered(weighed.where(high), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    rank = F.when(F.col("rank") <= k, F.col("rank"))
    return ranked.withColumn("rank", rank).unionByName(weighed.where(~high).withColumn("rank", F.lit(None).cast("long")))
