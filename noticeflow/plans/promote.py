"""The promotion flow: staged notices and documents into production, then verification.

Steps: merge notices, merge documents (each fails on duplicate staged keys),
write both production tables as new versions, and only then count.  The
counts read the written tables, so they verify what was committed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from noticeflow.operators.audit import verify_counts
from noticeflow.operators.upserts import promote_docs, promote_notices
from noticeflow.runtime import work_path
from noticeflow.source import Source
from noticeflow.sources.tables import write_table


@dataclass
class PromotionResult:
    notices_path: str
    docs_path: str
    verification: DataFrame


def promote_to_production(
    spark: SparkSession,
    staging_notices: DataFrame,
    prod_notices: DataFrame,
    staging_docs: DataFrame,
    prod_docs: DataFrame,
    source_name: str | None,
    now: datetime,
    source: Source,
    notices_out: str | None = None,
    docs_out: str | None = None,
) -> PromotionResult:
    """Promote, write the new production versions, and verify them."""
    notices = promote_notices(staging_notices, prod_notices, source_name, now)
    docs = promote_docs(staging_docs, prod_docs, source_name, now)
    notices_out = notices_out or work_path(spark, "notices_live")
    docs_out = docs_out or work_path(spark, "notice_files_live")
    write_table(notices, notices_out)
    write_table(docs, docs_out)
    verification = verify_counts(
        spark,
        staging_notices,
        staging_docs,
        spark.read.parquet(notices_out),
        spark.read.parquet(docs_out),
        source_name,
        source,
    )
    return PromotionResult(notices_out, docs_out, verification)
