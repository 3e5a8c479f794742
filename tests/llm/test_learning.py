"""Learned scores on invented documents: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import attention, toxicity

RNG = random.Random(4)
PLAIN = ["river", "stone", "window", "quiet", "letter", "music", "garden", "winter", "paper", "bridge", "of", "the", "and", "in"]
RUDE = ["blarg", "snork", "grumfle"]  # invented words that stand for insults


def prose(n):
    return " ".join(RNG.choices(PLAIN, k=n)).capitalize() + "."


def junk(n):
    return " ".join(w.upper() + "!!" for w in RNG.choices(PLAIN, k=n))


@pytest.fixture(scope="module")
def made(spark):
    rows = []
    for i in range(400):
        bad, rude = i % 4 == 0, i % 5 == 0
        text = "\n".join([prose(60), junk(400) if bad else prose(150), *(RNG.choices(RUDE, k=2) if rude else []), prose(40)])
        rows.append((i, text, int(not bad), int(rude)))
    odd = [(None, None, 1, 1), (1000, None, None, None), (1001, "", 0, None), (3, "Another text.", 1, 0)]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, quality int, toxic int").repartition(4)


def accuracy(df, label):
    held_out = df.where((F.col("doc_id") % 10 >= 5) & (F.col("doc_id") < 400))
    return held_out.agg(F.avg(((F.col("score") >= 0.3) == (F.col(label) == 1)).cast("int"))).first()[0]


def test_attention_learns_quality(made):
    docs = made.withColumn("score", F.lit("a column of this name"))
    model = attention.fit_quality(docs, made.where("doc_id % 10 < 5").select("doc_id", "quality"))
    got = attention.score_quality(docs, model)
    assert got.count() == made.count() and got.where("score IS NULL OR score < 0 OR score > 1").isEmpty()
    assert accuracy(got, "quality") > 0.97


def test_attention_without_rows():
    assert list(attention.AttentionModel().fit([], np.array([])).scores([None, b""])) == [0.5, 0.5]


def test_attention_gradient_equals_finite_differences():
    rng = np.random.default_rng(1)
    model = attention.AttentionModel()
    model.weights = {k: rng.normal(0, 0.3, v.shape) for k, v in model.weights.items()}
    lengths = np.array([1, 4, 2])
    starts, x = np.cumsum(lengths) - lengths, rng.normal(0, 1, (7, attention.N_FEATURES))
    labels, share = np.array([1.0, 0.0, 1.0]), np.array([0.25, 0.5, 0.25])

    def loss():
        score = model.forward(x, starts, lengths)[-1]
        return -(share * np.where(labels == 1, np.log(score), np.log(1 - score))).sum()

    gradient = model.gradient(x, starts, lengths, labels, share)
    for name, values in model.weights.items():
        for _ in range(5):
            at = tuple(rng.integers(0, n) for n in values.shape)
            kept, moved = values[at], []
            for step in (1e-5, -1e-5):
                values[at] = kept + step
                moved.append(loss())
            values[at] = kept
            assert abs((moved[0] - moved[1]) / 2e-5 - gradient[name][at]) < 1e-7


def test_one_bad_passage_of_a_long_text_is_learnt_from(spark):
    """Invented texts of about 100 passages; what makes a text bad is a single one of them."""
    def text(i):
        passages = [prose(150) for _ in range(100)]
        if i % 2:
            passages[5 + i % 90] = junk(150)
        return "\n".join(passages)

    docs = spark.createDataFrame([(i, text(i), 1 - i % 2) for i in range(120)], "doc_id long, text string, quality int").repartition(4)
    model = attention.fit_quality(docs, docs.where("doc_id < 80").select("doc_id", "quality"))
    got = attention.score_quality(docs.where("doc_id >= 80"), model)
    assert got.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() >= 38


def test_every_passage_is_encoded():
    text = b"a" * 5000 + b"!" * 5000
    x = attention.encode_passages(text)
    assert len(x) == 10 and x[0].argmax() != x[-1].argmax() and np.allclose((x[:, :-1] ** 2).sum(1), 1)


def test_toxicity_from_positives_and_unlabelled(made):
    known = made.where("doc_id % 10 < 5")
    model = toxicity.fit_toxicity(made, known.where("toxic = 1").select("doc_id"), prior=0.2)
    got = toxicity.score_toxicity(made, model)
    assert got.count() == made.count() and got.where("score IS NULL OR score < 0 OR score > 1").isEmpty()
    assert accuracy(got, "toxic") > 0.97


def test_toxicity_without_confirmed_examples(made):
    model = toxicity.fit_toxicity(made, made.select("doc_id").limit(0), prior=0.2)
    assert all(abs(s - 0.2) < 1e-6 for s in model.scores([None, b"any words"]))
