"""Prepares a text corpus for training, from raw documents to token-id files.

Each stage is ``(name, function)``; a function takes the session, the documents
that the stages before it kept and the folder of tables, and returns a
DataFrame.  ``run`` writes every stage's result as Parquet before the next one
reads it, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import decontamination, mixing, near_dedup, quality, token_files
from tallyline.llm.words import free_name
from tallyline.sources.staging import stage
from tallyline.sources.tables import table_path
from tallyline.streaming.storage import work_folder

QUALITY_THRESHOLD = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold."""
    labels = spark.read.parquet(table_path(root, "labels"))
    score = free_name(docs, "quality_score")
    return (quality.score_quality(docs, labels, score_column=score)
            .where(F.col(score) >= QUALITY_THRESHOLD).select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its five-word shingles."""
    return near_dedup.without_near_copies(docs, words_each=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(root, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and cut documents so that every source has its share of the words."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def write_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token ids to files with the tokenizer in TOKENIZER_DIR and read them back."""
    path = work_folder(spark, "corpus-token-ids")
    token_files.write_tokens(docs, path, os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_tokens(spark, path, ["doc_id", "n_tokens", "tokens"])


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, root), name)
    return docs
