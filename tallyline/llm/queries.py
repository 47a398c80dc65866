"""Corpus jobs over a folder of tables: each reads its whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm import (
    centroids, decontamination, exact_dedup, html_text, mixing, near_dedup, quality, repeated_spans, secrets,
    token_counts, token_files, toxicity,
)
from tallyline.sources.tables import table_path
from tallyline.streaming.storage import work_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.find_copies(_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of secrets in every document, scanned into a new ledger."""
    found = secrets.find_secrets(_table(spark, root, "documents"),
                                 work_folder(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"), F.sha2(spans, 256).alias("base_sha256"),
                        spans.alias("spans"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 per cent alike."""
    return near_dedup.near_groups(_table(spark, root, "documents"), words_each=2, percent=80)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes."""
    return mixing.taken_words(_table(spark, root, "documents"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats a benchmark item, with that item."""
    return decontamination.contaminated(_table(spark, root, "documents"),
                                        _table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document."""
    return quality.classify_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    return toxicity.classify_toxicity(_table(spark, root, "documents"),
                                      _table(spark, root, "labels"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in strings of 200 bytes that occur more than once."""
    cut = repeated_spans.remove_repeats(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with the squared distances of its cluster and of all."""
    found = centroids.cluster_vectors(_table(spark, root, "embeddings"))
    one_each = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # a row for each cluster
    return (found.join(F.broadcast(one_each), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document, with the vocabulary in TOKENIZER_DIR."""
    return token_counts.count_tokens(_table(spark, root, "documents"), os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from their files."""
    path = work_folder(spark, "token-ids")
    token_files.write_tokens(_table(spark, root, "documents"), path, os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.checksums(token_files.read_tokens(spark, path))
