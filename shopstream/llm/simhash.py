"""Near-duplicate groups by SimHash, found with covering locality-sensitive hashing.

Every document gets a 64-bit fingerprint: the majority, bit by bit, of the
hashes of its word shingles.  Two fingerprints are linked when at most
``distance`` bits differ.  To find all links without comparing all pairs, each
bit gets a non-zero vector of ``distance + 1`` bits, and each non-zero vector v
defines a table keyed on the fingerprint bits whose vectors have an odd product
with v.  Any ``distance`` vectors have a common v with even products, so any
pair within the distance has equal keys in some table: no link is missed.

Tables whose buckets are too full are split by applying the same construction
to the bits that their key leaves free, which keeps the guarantee and ends with
buckets of a few hundred different fingerprints at most.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import components
from shopstream.llm.frames import add_per_text, stored

BITS = 64
SEED = 42
MAX_BUCKET = 1024
#: With so few bits left free, a bucket is small whatever the data.
FINAL_BITS = 10


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()  # for bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(free: int, distance: int) -> list[int]:
    """Bit masks over the ``free`` bits; any ``distance`` of these bits are all outside some mask."""
    vectors = 2 ** (distance + 1) - 1
    positions = [i for i in range(BITS) if free >> i & 1]
    return [
        sum(1 << p for k, p in enumerate(positions) if (k % vectors + 1 & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def spanning_links(fingerprints: list[int], distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among the fingerprints; fewer than there are fingerprints."""
    links = []
    left = np.array(fingerprints, np.int64)
    while left.size:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= distance
            links += [(int(at), int(x)) for x in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def links_between(fingerprints: DataFrame, distance: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Pairs (a, b) of linked values of the distinct column ``fp`` that keep its connected groups together."""
    spark = fingerprints.sparkSession
    masks, found = [0], None
    rows = fingerprints.select("fp", F.lit(0).cast("long").alias("mask"))

    def bucket_links(buckets: pa.Array) -> pa.Array:
        found = [[{"a": a, "b": b} for a, b in spanning_links(fps, distance)] for fps in buckets.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    links_of = F.arrow_udf(bucket_links, "array<struct<a:bigint,b:bigint>>")
    while True:
        split = [(signed(m), signed(m | c)) for m in masks for c in covering_masks(~m & (1 << BITS) - 1, distance)]
        masks = sorted({m & (1 << BITS) - 1 for _, m in split})
        tables = spark.createDataFrame(split, "mask long, next long")
        keyed = rows.join(F.broadcast(tables), "mask").select(
            "fp", F.col("next").alias("mask"), F.col("fp").bitwiseAND(F.col("next")).alias("key"))
        sizes = stored(keyed.groupBy("mask", "key").count().where("count > 1"), "simhash-buckets")
        free_bits = max(BITS - m.bit_count() for m in masks)
        final = free_bits <= FINAL_BITS
        small = sizes if final else sizes.where(F.col("count") <= max_bucket)
        buckets = keyed.join(small, ["mask", "key"]).groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"))
        links = buckets.select(F.explode(links_of("fps")).alias("link")).select("link.*").distinct()
        found = links if found is None else found.union(links)
        large = sizes.where(F.col("count") > max_bucket)
        if final or large.isEmpty():
            return found.distinct()
        rows = stored(keyed.join(large, ["mask", "key"]).select("fp", "mask").distinct(), "simhash-split")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row (doc_id, text_hash, fingerprint, component_id, component_fp) per document.

    ``component_id`` is the smallest doc_id that links can reach, the document
    itself included; ``component_fp`` names the group by a fingerprint, also
    where no doc_id is known.  Texts shorter than a shingle hash as a whole;
    those without words (null included) have fingerprint zero and are linked
    like any other.  Repeated rows and equal texts share a fingerprint, which
    enters the search once, however many documents have it.
    """
    hashed = stored(add_per_text(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), {"fp": "long"},
        lambda texts: ((fingerprint(t, shingle_words),) for t in texts), as_bytes=True,
    ).drop("text"), "simhash")
    nodes = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = components(links_between(nodes, distance))
    members = nodes.join(groups, nodes.fp == groups.node, "left").select("fp", "first_id", "component")
    first = members.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("group_id"))
    ids = stored(members.join(first, "component", "left").select(
        "fp", F.coalesce("component", "fp").alias("component_fp"), F.coalesce("group_id", "first_id").alias("component_id")), "simhash-groups")
    return hashed.join(ids, "fp").select(
        "doc_id", "text_hash", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "component_fp")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The documents with one kept of each near-duplicate group: that with the smallest doc_id.

    Known ids come before null, and among texts of one id the smallest text hash
    decides.  A kept row that is repeated as a whole is kept once.  All columns
    of ``docs`` stay.
    """
    grouped = stored(near_duplicates(docs, shingle_words, distance), "simhash-members")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = grouped.groupBy("component_fp").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_hash")
    copies = grouped.groupBy("doc_id", "text_hash").count().where("count > 1")
    pair = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))
    chosen = stored(first.alias("f").join(copies.alias("c"), pair("f", "c"), "left").select(
        "f.doc_id", "f.text_hash", F.col("count").isNotNull().alias("repeated")), "simhash-first")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keep = lambda some: rows.alias("r").join(some.alias("k"), pair("r", "k"), "left_semi")
    once = keep(chosen.where("NOT repeated")).union(
        keep(chosen.where("repeated")).dropDuplicates(["doc_id", "text_hash"]))
    return once.select("doc.*")
