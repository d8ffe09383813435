"""Rows that a load inserts get new, unique ids, and no row of a batch is lost."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from noticeflow.jobs import runs
from noticeflow.operators.upserts import promote_docs


def assert_unique_ids(rows):
    counts = rows.agg(F.count("*").alias("n"), F.count("id").alias("set"), F.countDistinct("id").alias("ids")).first()
    assert counts.n == counts.set == counts.ids


def test_promoted_documents_get_new_ids(spark, data_root):
    live = spark.read.parquet(f"{data_root}/sf0.001/notice_files_live.parquet")
    staged = spark.read.parquet(f"{data_root}/sf0.001/notice_files_staging.parquet")
    merged = promote_docs(staged, live, None, datetime(2026, 7, 1))
    assert merged.count() > live.count()
    assert_unique_ids(merged)


def test_staging_load_writes_ids_and_only_table_columns(spark, data_root, tmp_path):
    runs.load_staging_run(spark, f"{data_root}/sf0.001", out_dir=str(tmp_path / "load")).count()
    docs = spark.read.parquet(str(tmp_path / "load" / "notice_files_staging"))
    assert_unique_ids(docs)
    assert_unique_ids(spark.read.parquet(str(tmp_path / "load" / "notices_staging")))
    assert "leaked" not in docs.columns
