"""Removal of lines that many documents share, through a sharded minimal perfect hash.

Each distinct line hash gets its own slot, without gaps, in its shard's index;
at that slot lie a fingerprint, which tells known lines from others, and the
number of documents with the line.  Documents look their lines up in these
arrays: lines are never joined to lines.

Documents are dealt into blocks.  A block sends each different line hash once
to the line's shard and gets back those found often enough, so a line that
stands in every document moves once per block, not once per document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.frames import stored

LINES_PER_SHARD = 1_000_000
BLOCKS_PER_PARTITION = 4
INDEX_TYPE = "shard int, slots array<bigint>, taken array<binary>, fingerprints binary, counts binary"


def line_hash(line: bytes) -> int | None:
    """Hash of a line without the ASCII white space at its ends, in ASCII lower case; None for a blank line."""
    key = line.strip().lower()
    return xxhash.xxh3_64_intdigest(key) - (1 << 63) if key else None


def mix(keys: np.ndarray, level: int) -> np.ndarray:
    """Scatter 64-bit keys; every level scatters them differently."""
    x = keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class LineIndex:
    """A minimal perfect hash from distinct 64-bit keys to counts.

    On each level, keys that are alone in their slot stay there; the others go
    on to the next level.  A key's number is the count of taken slots before its own.
    """

    def __init__(self, taken: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray):
        self.taken, self.fingerprints, self.counts = taken, fingerprints, counts
        before = np.cumsum([0, *(t.sum() for t in taken)])
        self.numbers = [np.cumsum(t) - 1 + b for t, b in zip(taken, before)]

    @staticmethod
    def fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mix(keys, -2) >> np.uint64(32)).astype(np.uint32)

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> LineIndex:
        taken, placed, left = [], [], np.arange(len(keys))
        while left.size:
            n_slots = max(64, 2 * left.size)
            slot = (mix(keys[left], len(taken)) % np.uint64(n_slots)).astype(np.int64)
            alone = np.bincount(slot, minlength=n_slots) == 1
            stay = alone[slot]
            placed.append(left[stay][np.argsort(slot[stay])])
            taken.append(alone)
            left = left[~stay]
        order = np.concatenate(placed) if placed else np.arange(0)
        return cls(taken, cls.fingerprint(keys[order]), np.minimum(counts[order], 2 ** 32 - 1).astype(np.uint32))

    def count(self, keys: np.ndarray) -> np.ndarray:
        """The stored count of each key; 0 for keys that are not in the index."""
        found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (taken, numbers) in enumerate(zip(self.taken, self.numbers)):
            slot = (mix(keys[left], level) % np.uint64(len(taken))).astype(np.int64)
            here = taken[slot]
            at, number = left[here], numbers[slot[here]]
            same = self.fingerprints[number] == self.fingerprint(keys[at])
            found[at[same]] = self.counts[number[same]]
            left = left[~here]
        return found

    def to_row(self) -> dict:
        return {"slots": [len(t) for t in self.taken], "taken": [np.packbits(t).tobytes() for t in self.taken],
                "fingerprints": self.fingerprints.tobytes(), "counts": self.counts.tobytes()}

    @classmethod
    def from_row(cls, row) -> LineIndex:
        taken = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for n, b in zip(row.slots, row.taken)]
        return cls(taken, np.frombuffer(row.fingerprints, np.uint32), np.frombuffer(row.counts, np.uint32))


def with_block(docs: DataFrame, blocks: int) -> DataFrame:
    """Each document as (block, doc); the block depends on its id and text alone."""
    return docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
                       F.struct("*").alias("doc"))


def lines_by_block(docs: DataFrame, blocks: int) -> DataFrame:
    """(block, line, n): how many documents of a block have the line, one row for each pair."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for block, text in zip(batch["block"].to_pylist(), batch["text"]):
                lines = set(map(line_hash, (text.as_py() or b"").split(b"\n"))) - {None}
                seen.update((block, line) for line in lines)
            pairs = list(zip(*seen)) or [(), ()]
            yield pa.record_batch([pa.array(pairs[0], pa.int32()), pa.array(pairs[1], pa.int64()),
                                   pa.array(seen.values(), pa.int64())], ["block", "line", "n"])

    texts = with_block(docs, blocks).select("block", F.col("doc.text").cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "block int, line bigint, n bigint")
    return counted.groupBy("block", "line").agg(F.sum("n").alias("n"))


def build_line_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row of arrays per shard over all distinct values of ``line``, with their summed counts."""

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        index = LineIndex.build(shard["line"].to_numpy(), shard["n"].to_numpy())
        return pd.DataFrame([{"shard": shard["shard"].iloc[0]} | index.to_row()])

    counts = lines.groupBy("line").agg(F.sum("n").alias("n"))
    return counts.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int")).groupBy("shard").applyInPandas(build, INDEX_TYPE)


def frequent_by_block(lines: DataFrame, index: DataFrame, shards: int, min_docs: int) -> DataFrame:
    """(block, line) for the lines of each block that the index counts in at least ``min_docs`` documents."""

    def probe(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return asked[["block", "line"]]
        often = LineIndex.from_row(shard.iloc[0]).count(asked["line"].to_numpy()) >= min_docs
        return asked.loc[often, ["block", "line"]]

    asked = lines.select("block", "line", F.pmod("line", F.lit(shards)).cast("int").alias("shard"))
    return asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(probe, "block int, line bigint")


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Remove the lines that occur in at least ``min_docs`` documents from every document.

    Lines are equal if they are so without ASCII white space at the ends and in
    ASCII lower case; blank lines stay.  The result has the columns of ``docs``
    with the remaining lines as ``text``, and ``n_lines`` (before) and
    ``n_dropped``, which replace columns of these names.  A null or empty text
    is one blank line and becomes empty.  Every row counts as a document.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    blocks = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = stored(lines_by_block(docs, blocks), "lines")
    shards = 1 + lines.count() // LINES_PER_SHARD
    index = stored(build_line_index(lines, shards), "line-index")
    frequent = frequent_by_block(lines, index, shards, min_docs)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, drop = None, set()
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            rows = zip(batch["block"].to_pylist(), batch["line"].to_pylist(), batch["is_doc"].to_pylist(), batch["text"])
            for at, line, is_doc, text in rows:
                if at != block:
                    block, drop = at, set()
                if not is_doc:
                    drop.add(line)
                    continue
                parts = (text.as_py() or "").encode().split(b"\n")
                kept = [p for p in parts if line_hash(p) not in drop] if drop else parts
                texts.append(b"\n".join(kept).decode())
                n_lines.append(len(parts))
                n_dropped.append(len(parts) - len(kept))
            rest = batch["rest"].filter(batch["is_doc"])
            yield pa.record_batch([rest, pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                                   pa.array(n_dropped, pa.int64())], ["rest", "text", "n_lines", "n_dropped"])

    names = [c for c in docs.columns if c.lower() != "text"]
    rest = F.struct(*[F.col(f"doc.`{c}`") for c in names]).alias("rest")
    rows = with_block(docs, blocks).select("block", F.lit(True).alias("is_doc"), F.lit(None).cast("long").alias("line"),
                                           F.col("doc.text").alias("text"), rest)
    asked = frequent.select("block", F.lit(False).alias("is_doc"), "line", F.lit(None).cast("string").alias("text"),
                            F.lit(None).cast(rows.schema["rest"].dataType).alias("rest"))
    dealt = rows.unionByName(asked).repartition("block").sortWithinPartitions("block", "is_doc")
    rest_type = rows.schema["rest"].dataType.simpleString()
    done = dealt.mapInArrow(rewrite, f"rest {rest_type}, text string, n_lines bigint, n_dropped bigint")
    return done.select(*["text" if c.lower() == "text" else F.col(f"rest.`{c}`") for c in docs.columns], "n_lines", "n_dropped")
