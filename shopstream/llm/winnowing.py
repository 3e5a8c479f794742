"""Benchmark decontamination by winnowing, in DataFrame operations only.

Texts are compared by hashes of a few words in a row.  Of every run of
neighbouring hashes only the smallest is kept, so equal passages keep equal
hashes wherever they stand: any shared span of ``window_words`` words leaves at
least one common fingerprint.  Documents that share one with a benchmark item
are then compared word by word, which extends each hit to all it covers and
removes chance matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.llm.frames import stored

GRAM_WORDS = 5
WINDOW_WORDS = 10
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything between words: ASCII other than lower-case letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def lowered(text: str) -> Column:
    """The text in lower case; a capital sigma does not depend on what follows it, so equal words stay equal."""
    return F.lower(F.replace(text, F.lit("\u03a3"), F.lit("\u03c3")))


def words(text: Column) -> Column:
    """The words of a lower-case text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def runs(items: Column, length: int, each: Callable[[Column], Column]) -> Column:
    """``each`` of every ``length`` neighbouring items, in order; empty if there are fewer items."""
    starts = F.when(F.size(items) >= length, F.sequence(F.lit(1), F.size(items) - length + 1))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: each(F.slice(items, i, length)))


def winnowed(text_words: Column, window_words: int, gram_words: int) -> Column:
    """The smallest gram hash of each window of ``window_words`` words."""
    grams = runs(text_words, gram_words, F.xxhash64)
    return let(grams, lambda g: runs(g, window_words - gram_words + 1, F.array_min))


def fingerprints(text: Column, window_words: int, gram_words: int, short: list[int]) -> Column:
    """Distinct winnowed hashes, and those of all runs of each length in ``short``."""
    return let(words(text), lambda w: F.array_distinct(F.concat(
        winnowed(w, window_words, gram_words), *[runs(w, n, F.xxhash64) for n in short])))


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """(item_id, length, window): the windows of each item; one of fewer words is a single window, one of none has none."""
    item = F.translate("text", CAPITALS, SMALL)
    rows = benchmark.select("item_id", words(item).alias("words")).where(F.size("words") > 0)
    whole = F.array(F.array_join("words", " "))
    windows = F.when(F.size("words") < window_words, whole).otherwise(
        runs(F.col("words"), window_words, lambda w: F.array_join(w, " ")))
    return rows.select("item_id", F.least(F.size("words"), F.lit(window_words)).alias("length"),
                       F.explode(windows).alias("window")).distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                   gram_words: int = GRAM_WORDS) -> tuple[DataFrame, DataFrame]:
    """Find the benchmark items that stand in each document.

    Returns two tables.  The first has one row (doc_id, text_hash, n_words) per
    document.  The second has (doc_id, text_hash, n_hit, item_ids) for documents
    with a hit: the number of their words inside any window of an item, and the
    items, sorted as text.  Words are runs of ASCII letters and digits, in ASCII
    lower case, and non-ASCII characters.  Null texts have no words.  Documents
    are told apart by id and text, so rows with the same id but different texts
    are judged each on their own, and repeated rows alike.
    """
    windows = stored(item_windows(benchmark, window_words), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    short = [n for n in lengths if n < window_words]
    of_text = lambda: fingerprints(lowered("text"), window_words, gram_words, short)
    wanted = benchmark.select(F.explode(of_text()).alias("mark")).distinct().withColumn("found", F.lit(True))

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    marks = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash",
        F.size(words(lowered("text"))).alias("n_words"), of_text().alias("marks"),
    ).select("row", "doc_id", "text_hash", "n_words", F.explode_outer("marks").alias("mark"))
    rows = stored(marks.join(wanted, "mark", "left").groupBy("row", "doc_id", "text_hash", "n_words").agg(
        F.max("found").alias("found")), "winnowed")

    key = ["doc_id", "text_hash"]
    suspects = stored(rows.where("found").select(*key).distinct(), "suspects")
    same = F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("t.text_hash") == F.col("s.text_hash"))
    suspect_words = texts.alias("t").join(suspects.alias("s"), same).select(
        "t.doc_id", "t.text_hash", words(F.translate("text", CAPITALS, SMALL)).alias("words"))
    spans = None
    for n in lengths:
        of_length = suspect_words.select(*key, F.lit(n).alias("length"), F.posexplode(
            runs(F.col("words"), n, lambda w: F.array_join(w, " "))).alias("start", "window"))
        spans = of_length if spans is None else spans.union(of_length)
    if spans is None:
        spans = suspect_words.select(*key, F.lit(0).alias("length"), F.lit(0).alias("start"), F.lit("").alias("window"))
    hits = stored(spans.join(windows.select("length", "window").distinct(), ["length", "window"]).distinct(), "benchmark-hits")

    before = Window.partitionBy(*key).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = hits.select(*key, end.alias("end"), F.greatest("start", F.max(end).over(before)).alias("from"))
    n_hit = covered.groupBy(*key).agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.col("from"))).alias("n_hit"))
    items = hits.select(*key, "length", "window").distinct().join(windows, ["length", "window"]).groupBy(*key).agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    pair = F.col("n.doc_id").eqNullSafe(F.col("i.doc_id")) & (F.col("n.text_hash") == F.col("i.text_hash"))
    found = n_hit.alias("n").join(items.alias("i"), pair).select("n.doc_id", "n.text_hash", "n_hit", "item_ids")
    return rows.select(*key, "n_words"), found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no window of a benchmark item, with all their columns."""
    hits = benchmark_hits(docs, benchmark)[1].select(F.col("doc_id").alias("hit_id"), "text_hash")
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("text_hash"))
    return docs.join(hits, same, "left_anti")
