"""Each operator applied to a folder of tables, with its result summarised in one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import attention, importance, line_index, line_rules, personal_data, set_join, simhash, token_counts, toxicity, tree_bpe, warc, winnowing
from shopstream.llm.frames import stored
from shopstream.session import new_run_dir

THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document's id falls into one of ``folds`` parts; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality verdict and word statistics of every document."""
    return line_rules.clean_lines(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text", "clean_text")


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fifth."""
    docs, held_out = table(spark, data_dir, "documents"), in_fold(5, 0)
    model = attention.fit_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    return scored(attention.score_quality(docs.select("doc_id", "text"), model), held_out)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents")).drop("component_fp", "text_hash")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the common kinds' spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.transform(F.arrays_zip("kinds", "starts", "ends"), lambda s: F.struct(
        s["kinds"].alias("kind"), F.concat_ws(":", s["kinds"], s["starts"], s["ends"]).alias("text")))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: s["text"]), ",")
    common = F.filter(spans, lambda s: s["kind"].isin(*personal_data.KINDS[:4]))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(text(common), 256).alias("base_sha256"), text(spans).alias("spans"))


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as counts and a digest."""
    kept = line_index.drop_frequent_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every document in bytes and tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json")).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from confirmed toxic and unlabelled documents outside the held-out quarter."""
    docs, held_out = table(spark, data_dir, "documents"), in_fold(4, 2)
    known = table(spark, data_dir, "labels").where(~held_out)
    prior = known.agg(F.coalesce(F.avg(F.col("toxic").cast("double")), F.lit(0.1))).first()[0]
    model = toxicity.fit_toxicity(docs.where(~held_out), known.where("toxic = 1"), prior)
    return scored(toxicity.score_toxicity(docs.select("doc_id", "text"), model), held_out)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    path = tokenizer("byte_bpe_50k.json")
    encoded = tree_bpe.encode_text(table(spark, data_dir, "documents").select("doc_id", "text"), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2(tree_bpe.decode_ids("token_ids", path), 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    records = warc.page_records(table(spark, data_dir, "pages"))
    archives = stored(warc.write_archives(records, new_run_dir(spark, "archives")), "archive-list")
    return warc.read_archives(archives).select(
        warc.page_id_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id_of("refers_to").alias("refers_to"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in every document."""
    rows, hits = winnowing.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    same = F.col("r.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("r.text_hash") == F.col("h.text_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return rows.alias("r").join(hits.alias("h"), same, "left").select(
        "r.doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its place in a draw of five in a hundred."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    gains = importance.bucket_gains(docs, table(spark, data_dir, "benchmark"))
    weighed = stored(importance.weigh(docs, gains).drop("text"), "weighed")
    return importance.draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")


def documents_alike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document whose word shingles are nearly those of others."""
    return set_join.similar_documents(table(spark, data_dir, "documents").select("doc_id", "text"))
