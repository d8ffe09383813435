"""Jobs that promote staged notices and documents into production and check the result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.jobs.common import DEFAULT_SOURCE, run_now, table
from noticeflow.operators.audit import verify_counts
from noticeflow.operators.upserts import (
    PRESERVED_NOTICE_COLUMNS,
    promote_docs as promote_docs_op,
    promote_notices as promote_notices_op,
    shared_notice_columns,
)
from noticeflow.plans.promote import promote_to_production


def active_notices_by_agency(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """After promoting every staged notice, active notices per (agency, notice type) in production.

    Values are grouped exactly as stored: ``''`` and NULL are groups of their own.
    Ids of inserted rows do not affect the counts, so none are allocated.
    """
    promoted = promote_notices_op(
        table(spark, data_dir, "notices_staging"),
        table(spark, data_dir, "notices_live"),
        None,
        run_now(now),
        number_inserts=False,
    )
    return (
        promoted.filter(F.col("active") == F.lit(True))
        .groupBy("agency", "notice_type")
        .agg(F.count(F.lit(1)).alias("active_notices"))
    )


def promote_notices(
    spark: SparkSession, data_dir: str, source: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Production notices after merging staged notices of ``source`` (all when None)."""
    merged = promote_notices_op(
        table(spark, data_dir, "notices_staging"),
        table(spark, data_dir, "notices_live"),
        source,
        run_now(now),
    )
    return merged.select(
        "global_notice_id", "title", "agency", "files_processed", "classification", "created_on", "modified_on"
    )


def promote_docs(
    spark: SparkSession, data_dir: str, source: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Production documents after merging staged documents of ``source`` (all when None)."""
    merged = promote_docs_op(
        table(spark, data_dir, "notice_files_staging"),
        table(spark, data_dir, "notice_files_live"),
        source,
        run_now(now),
    )
    return merged.select("global_notice_id", "file_name", "notice_id", "blob_url", "file_path", "updated_at")


def preview_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the notice promotion: row counts and column lists, nothing written.

    The insert/update split is a key-only join, so only key columns are read.
    """
    staging = table(spark, data_dir, "notices_staging")
    prod = table(spark, data_dir, "notices_live")
    shared = shared_notice_columns(staging, prod) + (["id"] if "id" in staging.columns and "id" in prod.columns else [])
    preserved = [c for c in shared if c in PRESERVED_NOTICE_COLUMNS]
    updated = [c for c in shared if c not in preserved and c not in ("global_notice_id", "modified_on", "id")]
    keys = prod.select(F.col("global_notice_id").alias("k")).distinct().withColumn("hit", F.lit(True))
    joined = staging.select("global_notice_id").join(keys, F.col("global_notice_id") == F.col("k"), "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("hit").isNull()).alias("inserts"),
        F.count_if(F.col("hit").isNotNull()).alias("updates"),
    )
    return counts.select(
        "source_rows",
        "inserts",
        "updates",
        F.lit(len(shared)).cast("int").alias("shared_columns"),
        F.lit(len(preserved)).cast("int").alias("preserved_columns"),
        F.lit(len(updated)).cast("int").alias("updated_columns"),
    )


def verify_promotion(spark: SparkSession, data_dir: str, source: str | None = DEFAULT_SOURCE.name) -> DataFrame:
    """The eight verification counts on the tables as they are, for one source."""
    return verify_counts(
        spark,
        table(spark, data_dir, "notices_staging", "source_name"),
        table(spark, data_dir, "notice_files_staging", "source_name"),
        table(spark, data_dir, "notices_live", "source_name", "global_notice_id"),
        table(spark, data_dir, "notice_files_live", "source_name", "blob_url"),
        source,
        DEFAULT_SOURCE,
    )


def promote_to_production_run(
    spark: SparkSession, data_dir: str, source: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Promote staged notices and documents, write both production tables, report the counts."""
    result = promote_to_production(
        spark,
        table(spark, data_dir, "notices_staging"),
        table(spark, data_dir, "notices_live"),
        table(spark, data_dir, "notice_files_staging"),
        table(spark, data_dir, "notice_files_live"),
        source,
        run_now(now),
        DEFAULT_SOURCE,
    )
    return result.verification

