"""Groups of documents whose sets of word shingles are alike, by a size-aware join of sets.

Two sets with a Jaccard similarity of t or more miss few of each other's
elements.  How to use that depends on their size:

* light (small) sets list all their subsets of the size that similar sets must
  have in common; similar sets meet in one of them;
* heavy (large) sets have too many subsets.  With all elements in one order, rare
  ones first, similar sets have one of their first few elements in common, so a
  heavy set only scans the inverted lists of those.

The boundary is the size for which the estimated work of both is least.

A shingle or subset that many sets share makes a long list.  Short lists give
pairs, which are compared once each however many lists they meet in.  The sets
of long lists are compared block by block inside tasks, where a set that is
linked to the block's first ones needs no further comparison, so that no pairs
are written out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import components
from shopstream.llm.frames import add_per_text, pieces, stored, values

#: Counters for the frequency of shingles (16 MB), sent around in blocks.
CELLS = 1 << 22
CELL_BLOCK = 1 << 14
#: Partial counts that one task adds up.
FAN_IN = 256
#: Bits that tell which keys more than one set has (8 MB), sent around in 64-bit words.
KEY_BITS = 1 << 26
#: Larger sets are always heavy.
MAX_LIGHT = 24
#: Sets in a list that still gives pairs, and sets and elements in a block of a longer list.
MAX_PAIRED = 128
BLOCK_SETS = 1024
BLOCK_ELEMENTS = 1 << 22
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; of the whole sequence if it is shorter."""
    hashes = np.concatenate([
        np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
        for found in (p.split() for p in pieces((text or b"").lower(), rb"\S"))])  # for bytes: ASCII letters and spaces
    size = min(words, len(hashes))
    if not size:
        return hashes
    rolled = hashes[:len(hashes) - size + 1].copy()
    for k in range(1, size):
        rolled = rolled * FACTOR + hashes[k:len(hashes) - size + 1 + k]
    return np.unique(rolled ^ rolled >> np.uint64(32))


def common_needed(a, b, percent: int):
    """How many elements sets of these sizes must share to be alike."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(size: int, percent: int) -> int:
    """Elements at the beginning of a set of which similar sets share one."""
    return size - -(-percent * size // 100) + 1


@cache
def subset_sizes(size: int, light: int, percent: int) -> list[int]:
    """Sizes of the subsets that a light set must list to meet every other light set."""
    partners = range(-(-percent * size // 100), min(light, 100 * size // percent) + 1)
    return sorted({common_needed(size, s, percent) for s in partners})


def light_boundary(sizes: np.ndarray, list_length: float, percent: int) -> int:
    """The largest size of light sets: where listing their subsets and scanning lists for the others cost least.

    ``sizes`` counts the documents by set size up to ``MAX_LIGHT``; larger ones cost the same whatever the boundary.
    """
    def cost(light: int) -> float:
        subsets = sum(sizes[n] * sum(comb(n, c) for c in subset_sizes(n, light, percent)) for n in range(1, light + 1))
        scanned = range(-(-percent * (light + 1) // 100), len(sizes))
        return subsets + sum(sizes[n] * prefix_length(n, percent) * (1 + list_length) for n in scanned)

    return min(range(len(sizes)), key=cost)


def packed(counts: np.ndarray) -> bytes:
    """A block of counters in the fewest bytes that hold the largest."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, f"u{len(memoryview(counts)) // CELL_BLOCK}")


def shingle_frequencies(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(counters of shingles by hash, documents by set size up to ``MAX_LIGHT``) over the column ``text``."""
    width = CELLS + CELL_BLOCK  # the last block holds the set sizes

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int32)
        for batch in batches:
            for text in values(batch.column(0)):
                found = shingle_set(text, words)
                total[(found % np.uint64(CELLS)).astype(np.int64)] += found.size > 0
                if found.size <= MAX_LIGHT:
                    total[CELLS + found.size] += 1
        used = [i for i in range(0, width, CELL_BLOCK) if total[i:i + CELL_BLOCK].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), pa.array([packed(total[i:i + CELL_BLOCK]) for i in used], pa.binary())], ["at", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(CELL_BLOCK, np.int64)
        for counts in group.column("counts"):
            total += unpacked(counts.as_buffer())
        return pa.table({"at": group.column("at")[:1], "part": group.column("part")[:1], "counts": pa.array([packed(total)], pa.binary())})

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "at long, counts binary").withColumn("part", F.spark_partition_id())
    for _ in range(2):
        parts = parts.withColumn("part", (F.col("part") / FAN_IN).cast("int")).groupBy("at", "part").applyInArrow(add, "at long, part int, counts binary")
    total = np.zeros(width, np.int64)
    for row in parts.select("at", "counts").toLocalIterator():  # one row per block of counters
        total[row["at"]:row["at"] + CELL_BLOCK] += unpacked(row["counts"])
    return np.minimum(total[:CELLS], np.iinfo(np.int32).max).astype(np.int32), total[CELLS:CELLS + MAX_LIGHT + 1]


def meeting_points(elements: np.ndarray, counts: np.ndarray, light: int, percent: int) -> np.ndarray:
    """Keys that a set shares with every similar set: subsets among light sets, rare elements with heavy ones."""
    size, keys = len(elements), []
    if size <= light:
        mixed = elements * FACTOR ^ elements >> np.uint64(29)
        whole = mixed.sum(dtype=np.uint64)
        for common in subset_sizes(size, light, percent):
            left_out = np.array(list(combinations(mixed, size - common)), np.uint64).reshape(comb(size, common), size - common)
            keys.append((whole - left_out.sum(1, dtype=np.uint64)) * FACTOR + np.uint64(common))
    if 100 * size >= percent * (light + 1):
        order = np.lexsort((elements, counts[(elements % np.uint64(CELLS)).astype(np.int64)]))
        keys.append(elements[order[:prefix_length(size, percent)]])
    return np.concatenate(keys).view(np.int64)


def links_among(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Numbers of similar sets, enough of them to connect all that are connected."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    elements, inverse, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(found > 1) - 1  # elements of a single set are never common
    rows = np.zeros((len(sets), int(shared[-1]) // 64 + 1), np.uint64)
    keep = found[inverse] > 1
    column = shared[inverse[keep]].astype(np.uint64)
    np.bitwise_or.at(rows, (np.repeat(np.arange(len(sets)), sizes)[keep], column >> np.uint64(6)), np.uint64(1) << (column & np.uint64(63)))
    left = np.argsort(-np.bitwise_count(rows).sum(1, dtype=np.int64) / sizes, kind="stable")  # the most typical set first
    while left.size:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            common = np.bitwise_count(rows[left] & rows[at]).sum(1, dtype=np.int64)
            near = common >= common_needed(sizes[left], sizes[at], percent)
            yield from ((int(at), int(x)) for x in left[near])
            reached += left[near].tolist()
            left = left[~near]


def links_in_long_lists(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) among the sets of each list, found in tasks that hold two blocks of it at most.

    ``members`` has (key, set_id, blocks), ``texts`` (set_id, text).
    """
    own = F.pmod(F.xxhash64("set_id", "key"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = members.withColumn("own", own).withColumn("other", other).select(
        "key", "set_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("set_id").to_numpy()
        links = list(links_among([shingle_set(t, words) for t in values(group.column("text"))], percent))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return dealt.join(texts, "set_id").groupBy("key", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def bit_of(keys: np.ndarray) -> np.ndarray:
    mixed = keys.view(np.uint64) * FACTOR
    return (mixed >> np.uint64(32)).astype(np.int64) % KEY_BITS


def key_filter(shared: DataFrame) -> np.ndarray:
    """Bits set for all keys of ``shared``; at most one row per 64 bits reaches the driver."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = bit_of(batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.left_shift(np.int64(1), at & 63))], ["word", "bits"])

    found = shared.select("key").mapInArrow(rows, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(KEY_BITS // 64, np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits


def may_be_shared(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """False where no other set has the key."""
    at = bit_of(keys)
    return bits[at >> 6] >> (at & 63) & 1 > 0


def similar_sets(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(documents with ``set_id`` and ``n_shingles``, links (a, b) between the ids of similar sets)."""
    counts, sizes = shingle_frequencies(docs, words)
    light = light_boundary(sizes, counts.sum(dtype=np.int64) / max(1, np.count_nonzero(counts)), percent)
    spread = docs.sparkSession.sparkContext.broadcast(counts)

    def describe(texts: Iterable[bytes | None]) -> Iterator[tuple]:
        for text in texts:
            found = shingle_set(text, words)
            keys = meeting_points(found, spread.value, light, percent) if found.size else np.zeros(0, np.int64)
            yield int(np.uint64(xxhash.xxh64_intdigest(found.tobytes())).view(np.int64)), len(found), keys.tobytes()

    described = stored(add_per_text(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), {"set_id": "long", "n_shingles": "long", "keys": "binary"},
        describe, as_bytes=True).drop("text"), "shingle-sets")
    one_each = stored(described.where("n_shingles > 0").dropDuplicates(["set_id"]).select("set_id", "n_shingles", "keys"), "shingle-keys")
    key_rows = lambda keep: F.explode(F.arrow_udf(
        lambda keys: pa.array([keep(np.frombuffer(k.as_buffer(), np.int64)) for k in keys], pa.list_(pa.int64())), "array<bigint>")("keys"))
    repeated = one_each.select(key_rows(lambda keys: keys).alias("key")).groupBy("key").count().where("count > 1")
    known = docs.sparkSession.sparkContext.broadcast(key_filter(repeated))
    lists = stored(one_each.select("set_id", "n_shingles", key_rows(lambda keys: keys[may_be_shared(keys, known.value)]).alias("key")), "shingle-lists")
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("elements") / BLOCK_ELEMENTS))
    shared = lists.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("elements")).where("n > 1")
    members = stored(lists.join(shared.select("key", "n", blocks.alias("blocks")), "key"), "shingle-lists-shared")

    short = members.where(F.col("n") <= MAX_PAIRED)
    size = lambda side: F.col(f"{side}.n_shingles")
    alike = (100 * size("x") >= percent * size("y")) & (100 * size("y") >= percent * size("x"))
    pairs = stored(short.alias("x").join(short.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.set_id") < F.col("y.set_id")) & alike).select(
        F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct(), "set-pairs")
    long = members.where(F.col("n") > MAX_PAIRED)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).union(long.select("set_id")).distinct()
    first = described.groupBy("set_id").agg(F.min("text_hash").alias("text_hash")).join(wanted, "set_id")
    texts = stored(docs.select(F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")).join(
        first, "text_hash").dropDuplicates(["set_id"]).select("set_id", "text"), "set-texts")
    links = links_of_pairs(pairs, texts, words, percent).union(links_in_long_lists(long, texts, words, percent))
    return described.drop("keys"), stored(links, "set-links")


def links_of_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are alike.  Texts travel instead of sets, as they take less room."""
    def alike(first: pa.Array, second: pa.Array) -> pa.Array:
        found, known, a = [], None, None
        for x, y in zip(first, second):
            if x != known:  # pairs come sorted by their first set
                known, a = x, shingle_set(x.as_py(), words)
            b = shingle_set(y.as_py(), words)
            both = np.sort(np.concatenate([a, b]), kind="stable")
            found.append(np.count_nonzero(both[1:] == both[:-1]) >= common_needed(len(a), len(b), percent))
        return pa.array(found, pa.bool_())

    side = lambda name: texts.select(F.col("set_id").alias(name), F.col("text").alias(f"{name}_text"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return both.where(F.arrow_udf(alike, "boolean")("a_text", "b_text")).select("a", "b")


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per document of ``docs`` (doc_id, text).

    A document's set holds its distinct shingles of ``words`` words, in lower
    case, or the whole sequence if it is shorter.  Documents are linked when the
    sets' common part is at least ``percent`` hundredths of their union;
    ``component_id`` is the smallest doc_id that links reach, the document's own
    included, null only if no id there is known.  Texts without words, null
    included, have no shingles and are linked with nothing.  Repeated rows are
    returned as often as they occur.
    """
    described, links = similar_sets(docs, words, percent)
    groups = components(links)
    firsts = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    named = firsts.join(groups, F.col("set_id") == F.col("node"), "left").select("set_id", "first_id", "component")
    group_ids = named.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("group_id"))
    ids = stored(named.join(group_ids, "component", "left").select("set_id", F.coalesce("group_id", "first_id").alias("component_id")), "set-groups")
    rows = described.join(ids, "set_id", "left")
    return rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
