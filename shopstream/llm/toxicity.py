"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic texts serve as labelled examples; everything else is
unlabelled and may be toxic too.  With the share p of toxic texts, the risk of
a classifier is p * R+(positives) + max(0, R-(unlabelled) - p * R-(positives)):
the last term corrects for the toxic texts among the unlabelled ones and is
held at zero or more, so that the classifier cannot gain by memorising.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.frames import add_per_text, stored, values

SAMPLE_POSITIVE = 2000
SAMPLE_UNLABELLED = 6000
MAX_WORDS = 1000
MIN_TEXTS = 3
#: Least worth of a word: log of its over-representation times the root of its confirmed texts.
MIN_WORTH = 4.0
#: Different words that a worker counts before it passes them on, and confirmed documents whose ids are broadcast.
MAX_COUNTED = 300_000
MAX_BROADCAST = 1_000_000
STEM_BYTES = 6
EPOCHS = 600
DECAY = 1e-4

#: Lower-cases ASCII letters and turns ASCII digits and punctuation into spaces.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def word_set(text: bytes | None) -> set[bytes]:
    """A text's words, and the beginnings of the longer ones, which words of one stem share."""
    words = set((text or b"").translate(TO_WORDS).split())
    return words | {w[:STEM_BYTES] + b"~" for w in words if len(w) > STEM_BYTES}


class UnlabelledModel:
    """A linear classifier over the presence of selected words."""

    def __init__(self, words: list[str]):
        self.number = {w.encode("latin-1"): i for i, w in enumerate(words)}
        self.weights, self.bias = np.zeros(len(words)), 0.0

    def present(self, text: bytes | None) -> list[int]:
        return sorted(self.number[w] for w in self.number.keys() & word_set(text))

    def fit(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, rate: float = 0.05) -> UnlabelledModel:
        """Minimise the non-negative risk by Adam; rows are texts, columns words.

        The first half of the epochs uses the logistic loss, which finds the way
        from any start; the second half the sigmoid loss, which is bounded, so that
        no single text outweighs the correction.
        """
        if not len(positive) or not len(unlabelled):
            self.bias = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
            return self
        with_bias = lambda rows: np.hstack([rows, np.ones((len(rows), 1))])
        p, u = with_bias(positive), with_bias(unlabelled)
        w = np.zeros(p.shape[1])
        mean, square = np.zeros_like(w), np.zeros_like(w)
        for epoch in range(1, EPOCHS + 1):
            at_p, at_u = np.clip(p @ w, -30, 30), np.clip(u @ w, -30, 30)
            chance_p, chance_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
            if 2 * epoch <= EPOCHS:
                loss, slope, slope_toxic = lambda at, chance: np.logaddexp(0, at), lambda chance: chance, chance_p - 1
            else:
                loss, slope = lambda at, chance: chance, lambda chance: chance * (1 - chance)
                slope_toxic = -slope(chance_p)
            clean_risk = loss(at_u, chance_u).mean() - prior * loss(at_p, chance_p).mean()
            clean = u.T @ slope(chance_u) / len(u) - prior * (p.T @ slope(chance_p)) / len(p)
            toxic = prior * (p.T @ slope_toxic) / len(p)
            gradient = (toxic + clean if clean_risk >= 0 else -clean) + DECAY * w
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient ** 2
            w -= rate * (mean / (1 - 0.9 ** epoch)) / (np.sqrt(square / (1 - 0.999 ** epoch)) + 1e-8)
        self.weights, self.bias = w[:-1], float(w[-1])
        return self

    def scores(self, texts: Iterable[bytes | None]) -> Iterator[float]:
        for text in texts:
            yield float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[self.present(text)].sum(), -30, 30))))


def texts_with_word(docs: DataFrame, name: str) -> DataFrame:
    """(word, ``name``): how many texts hold each word."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in values(batch.column(0)):
                counts.update(word_set(text))
                if len(counts) > MAX_COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    found = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias(name))


def toxic_words(docs: DataFrame, confirmed: DataFrame) -> list[str]:
    """The words most over-represented in confirmed texts, counted over all documents."""
    known = stored(confirmed.select("doc_id").where("doc_id IS NOT NULL").distinct(), "toxicity-confirmed")
    n_known = known.count()
    of_known = docs.join(F.broadcast(known) if n_known <= MAX_BROADCAST else known, "doc_id", "left_semi")
    in_toxic = texts_with_word(of_known, "n").where(F.col("n") >= MIN_TEXTS)
    counted = in_toxic.join(texts_with_word(docs, "in_all"), "word")
    lift = (F.col("n") + 0.5) / (n_known + 1) / ((F.col("in_all") + 0.5) / (docs.count() + 1))
    worth = counted.select("word", (F.log(lift) * F.sqrt("n")).alias("worth")).where(F.col("worth") >= MIN_WORTH)
    return [r.word for r in worth.orderBy(F.desc("worth"), "word").limit(MAX_WORDS).collect()]


def fit_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float,
                 positives: int = SAMPLE_POSITIVE, unlabelled: int = SAMPLE_UNLABELLED) -> UnlabelledModel:
    """Choose words over all of ``docs``, then weigh them on a bounded sample.

    ``confirmed`` holds the doc_id of confirmed toxic documents and ``prior`` the
    share of toxic documents in the corpus.  The features are up to ``MAX_WORDS``
    words of at least ``MIN_TEXTS`` confirmed texts; the sample has up to
    ``positives`` confirmed documents and ``unlabelled`` others of any kind.
    """
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    known = confirmed.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(*by_hash).limit(positives)
    rest = docs.select("doc_id").distinct().orderBy(*by_hash).limit(unlabelled)
    drawn = known.withColumn("toxic", F.lit(True)).union(rest.withColumn("toxic", F.lit(False)))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    words_of = lambda texts: (([w.decode("latin-1") for w in word_set(t)],) for t in texts)
    sample = stored(add_per_text(texts, {"words": "array<string>"}, words_of, as_bytes=True).select(
        "doc_id", "toxic", "words").orderBy(F.xxhash64("doc_id", "words"), "toxic").limit(positives + unlabelled),
        "toxicity-sample")
    model = UnlabelledModel(toxic_words(docs, confirmed))
    known_words = F.array(*[F.lit(w.decode("latin-1")) for w in model.number]) if model.number else F.array().cast("array<string>")
    rows = sample.select("toxic", F.array_intersect("words", known_words).alias("words")).collect()
    x = np.zeros((len(rows), len(model.number)))
    for i, row in enumerate(rows):
        x[i, [model.number[w.encode("latin-1")] for w in row.words]] = 1
    toxic = np.array([r.toxic for r in rows], bool)
    return model.fit(x[toxic], x[~toxic], prior)


def score_toxicity(docs: DataFrame, model: UnlabelledModel) -> DataFrame:
    """Add ``score``, the estimated chance that a text is toxic, from its whole text alone; null counts as empty."""
    return add_per_text(docs, {"score": "double"}, lambda texts: ((s,) for s in model.scores(texts)), as_bytes=True)
