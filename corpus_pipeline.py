"""From collected documents to encoded training data, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written and read again
before the next one, so a lost executor costs at most a part of one stage.  All stages but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noticeflow.llm import bpe, decontamination, near_duplicates, secrets, toxicity
from noticeflow.llm.queries import vocabulary_file
from noticeflow.runtime import prepare, work_path
from noticeflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the grammar, learned from ``labels`` and all documents, does not take for toxic."""
    model = toxicity.fit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    prepare(spark)
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    prepare(spark)
    return secrets.mask_secrets(docs, secrets.train_forest(secrets.made_up_findings(spark)))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and token ids of every document."""
    prepare(spark)
    return bpe.encode_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one wrote."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
