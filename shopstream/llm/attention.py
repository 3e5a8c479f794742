"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of equal length.  Every passage is encoded by
how often each kind of character follows each other kind, and by how many of
its words are new to it.  Only documents have
labels; gated attention learns from them which passages matter: passage h gets
the weight softmax(w . (tanh(V h) * sigmoid(U h))), and a logistic layer scores
the weighted sum of the passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.frames import add_per_text

PASSAGE_BYTES = 1000
#: Kinds of characters; the kinds after these are other ASCII, first and later bytes of non-ASCII characters.
KINDS = (" ", "\n\t\r", "aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "!?",
         "'\"", "()[]{}", "#*$%&", "-_/\\")
N_KINDS = 16
N_PAIRS = N_KINDS * N_KINDS
N_FEATURES = N_PAIRS + 1

SAMPLE_PER_LABEL = 1500
SAMPLE_PASSAGES = 20_000
HIDDEN = 16
EPOCHS = 200
#: Features vary at least this much, and lie at most so far from their mean once scaled.
LEAST_DEVIATION = 0.02
MAX_SCALED = 1.0


def kind_table() -> np.ndarray:
    table = np.full(256, N_KINDS - 3, np.int64)
    for kind, characters in enumerate(KINDS):
        table[list(characters.encode())] = kind
    table[128:192] = N_KINDS - 1
    table[192:] = N_KINDS - 2
    return table


KIND_OF = kind_table()


def encode_passages(text: bytes | None) -> np.ndarray:
    """One row of features per passage of the whole text; an empty text is one passage of zeros."""
    text = text or b""
    kinds = KIND_OF[np.frombuffer(text, np.uint8)]
    n = max(1, round(len(kinds) / PASSAGE_BYTES))
    ends = [len(text) * k // n for k in range(n + 1)]
    pairs = kinds[:-1] * N_KINDS + kinds[1:]
    passage = np.repeat(np.arange(n), np.diff(ends))[1:]
    counts = np.bincount(passage * N_PAIRS + pairs, minlength=n * N_PAIRS).reshape(n, N_PAIRS)
    words = [text[a:b].split() for a, b in zip(ends, ends[1:])]
    different = np.array([[len(set(w)) / len(w) if w else 0] for w in words])
    return np.hstack([np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))), different]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over passages, trained with Adam on the log loss; both labels weigh the same in total."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {"v": draw(N_FEATURES, HIDDEN), "u": draw(N_FEATURES, HIDDEN), "w": draw(HIDDEN),
                        "c": np.zeros(N_FEATURES, np.float32), "b": np.zeros(1, np.float32)}

        self.mean, self.scale = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)

    def scaled(self, passages: np.ndarray) -> np.ndarray:
        return np.clip((passages - self.mean) * self.scale, -MAX_SCALED, MAX_SCALED)

    def forward(self, passages: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        p = self.weights
        t, g = np.tanh(passages @ p["v"]), sigmoid(passages @ p["u"])
        logits = (t * g) @ p["w"]
        weight = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), lengths))
        weight /= np.repeat(np.add.reduceat(weight, starts), lengths)
        bags = np.add.reduceat(weight[:, None] * passages, starts)
        return t, g, weight, bags, sigmoid(bags @ p["c"] + p["b"])

    def gradient(self, x: np.ndarray, starts: np.ndarray, lengths: np.ndarray, labels: np.ndarray, share: np.ndarray) -> dict:
        """How the log loss, with each document weighing its ``share``, changes with every weight."""
        p = self.weights
        t, g, weight, pooled, score = self.forward(x, starts, lengths)
        error = ((score - labels) * share).astype(x.dtype)
        d_weight = (x @ p["c"]) * np.repeat(error, lengths)
        d_logit = weight * (d_weight - np.repeat(np.add.reduceat(weight * d_weight, starts), lengths))
        d_hidden = d_logit[:, None] * p["w"]
        return {"v": x.T @ (d_hidden * g * (1 - t * t)), "u": x.T @ (d_hidden * t * g * (1 - g)),
                "w": (t * g).T @ d_logit, "c": pooled.T @ error, "b": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, rate: float = 0.2, decay: float = 1e-4) -> AttentionModel:
        """``labels`` are 0 or 1; without any row the score stays one half."""
        if not bags:
            return self
        lengths = np.array([len(b) for b in bags])
        starts, x = np.cumsum(lengths) - lengths, np.concatenate(bags)
        self.mean, self.scale = x.mean(0), 1 / (x.std(0) + LEAST_DEVIATION) / np.sqrt(N_FEATURES).astype(np.float32)
        x = self.scaled(x)
        share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for epoch in range(1, EPOCHS + 1):
            p, gradient = self.weights, self.gradient(x, starts, lengths, labels, share)
            for k, v in gradient.items():
                v = v + decay * p[k] * (k != "b")
                mean[k] = 0.9 * mean[k] + 0.1 * v
                square[k] = 0.999 * square[k] + 0.001 * v * v
                step = mean[k] / (1 - 0.9 ** epoch) / (np.sqrt(square[k] / (1 - 0.999 ** epoch)) + 1e-8)
                p[k] = (p[k] - rate * step).astype(np.float32)
        return self

    def scores(self, texts: Iterable[bytes | None]) -> Iterator[float]:
        for text in texts:
            passages = self.scaled(encode_passages(text))
            yield float(self.forward(passages, np.array([0]), np.array([len(passages)]))[-1][0])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, passages: int = SAMPLE_PASSAGES) -> AttentionModel:
    """Train on a sample of labelled documents, drawn by a hash of their ids and learnt from as a whole.

    ``labels`` has (doc_id, quality).  Of each label, the sample has at most
    ``per_label`` documents with ``passages`` passages together; a document that
    doesn't fit any more is passed over, not shortened.
    """
    label, by_hash = F.col("quality").cast("int").alias("label"), [F.xxhash64("doc_id"), "doc_id"]
    drawn = None
    for value in (0, 1):
        some = labels.where(F.col("quality") == value).select("doc_id", label).distinct().orderBy(*by_hash).limit(per_label)
        drawn = some if drawn is None else drawn.union(some)
    size = F.greatest(F.lit(1), F.round(F.octet_length("text") / PASSAGE_BYTES)).cast("long")
    sizes = docs.select("doc_id", F.coalesce(size, F.lit(1)).alias("size")).join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "label").agg(F.sum("size"))
    chosen, left = [], {0: passages, 1: passages}
    for doc_id, value, n in sizes.orderBy(*by_hash, "label").limit(2 * per_label).collect():
        if n <= left[value]:
            left[value] -= n
            chosen.append((doc_id, value))
    sample = docs.select("doc_id", "text").join(F.broadcast(docs.sparkSession.createDataFrame(chosen, drawn.schema)), "doc_id")
    encoded = lambda texts: ((encode_passages(t).astype(np.float16).tobytes(),) for t in texts)
    rows = add_per_text(sample, {"passages": "binary"}, encoded, as_bytes=True).select(
        "doc_id", "label", "passages").orderBy(F.xxhash64("doc_id", "passages"), "label").collect()
    bags = [np.frombuffer(r.passages, np.float16).astype(np.float32).reshape(-1, N_FEATURES) for r in rows]
    return AttentionModel().fit(bags, np.array([r.label for r in rows], np.float32))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, the estimated chance that a document is good, from its whole text alone.

    Null and empty texts are scored as one passage without characters.
    """
    return add_per_text(docs, {"score": "double"}, lambda texts: ((s,) for s in model.scores(texts)), as_bytes=True)
