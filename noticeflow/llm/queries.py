"""One job per operator: functions of ``(spark, data_dir)`` over the folder's whole ``documents`` table.

``labels`` and ``benchmark`` are read where an operator learns from labels or searches for passages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm import (
    alignment, bpe, decontamination, language, licenses, near_duplicates, quality_model, quality_rules, repeated_passages, secrets,
    token_counts, toxicity,
)
from noticeflow.sources.tables import read_table


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: its number of tokens and the digests of both results."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), vocabulary_file())


def piece_model_file() -> str:
    """The sentence-piece model in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence texts and notices in every document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by digest."""
    trees = secrets.train_forest(secrets.made_up_findings(spark))
    return secrets.find_secrets(read_table(spark, data_dir, "documents"), trees)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies inside benchmark passages, and of how many items.

    ``items_sha256`` is the digest of the item ids, sorted as strings and joined by commas.
    """
    found = decontamination.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that name theirs."""
    docs = read_table(spark, data_dir, "documents")
    return language.predict(docs, language.fit(docs))


def context_limit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that each context limit keeps and cuts."""
    return token_counts.context_limits(token_counts.length_histogram(read_table(spark, data_dir, "documents"), vocabulary_file()))


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from ``labels.quality``."""
    docs = read_table(spark, data_dir, "documents")
    return quality_model.score(docs, quality_model.fit(docs, read_table(spark, data_dir, "labels")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and the one of each that is kept."""
    classes = near_duplicates.duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from ``labels.toxic``."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand elsewhere too: its words, those removed and the digest of the rest."""
    kept = repeated_passages.without_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the sentence-piece tokens of every document correspond, with corpus-wide counts of their links."""
    aligned = alignment.align(read_table(spark, data_dir, "documents"), vocabulary_file(), piece_model_file())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
