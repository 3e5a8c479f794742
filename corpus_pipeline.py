"""From raw documents to token ids: keep good text, drop shared lines, near copies and benchmark passages, then encode.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
the last returns their tokens.  Stages are stored one after another, so a lost
executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import attention, line_index, simhash, tree_bpe, winnowing
from shopstream.llm.frames import stored
from shopstream.llm.queries import THRESHOLD, in_fold, table, tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = attention.fit_quality(docs, table(spark, data_dir, "labels").where(~in_fold(5, 0)))
    return attention.score_quality(docs, model).where(F.col("score") >= THRESHOLD).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; their lengths follow."""
    kept = line_index.drop_frequent_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return winnowing.remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids) of every document."""
    encoded = tree_bpe.encode_text(docs.select("doc_id", "text"), tokenizer("byte_bpe_50k.json"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good),
    ("shared_lines", drop_shared_lines),
    ("near_copies", drop_near_copies),
    ("benchmark_text", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the tokens of the documents that remain."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
