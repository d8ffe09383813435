"""Jobs that audit and repair the notice and document tables."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from noticeflow.functions import is_uuid
from noticeflow.jobs.common import DEFAULT_SOURCE, DEFAULT_TODAY, run_now, table, write_reports
from noticeflow.operators.audit import audit_ids, count_by_source as count_op, find_duplicates, id_range as id_range_op
from noticeflow.operators.ordering import sample_rows
from noticeflow.operators.repair import (
    clear_leaked_urls as clear_op,
    clone_table,
    find_orphans,
    mark_purge,
    null_source_uuid,
    purge,
    renumber,
    rewrite_keys,
    schema_rows,
    uuid_ids_of,
)
from noticeflow.runtime import cut_lineage, work_path
from noticeflow.sources.tables import read_partitioned, write_table

# The id prefix used before the source key was settled, and the rewrite guard.
OLD_PREFIX = "portal_old_"


def audit_uuid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total production notices and those with a UUID notice id or global id."""
    return audit_ids(table(spark, data_dir, "notices_live", "notice_id", "global_notice_id"))


def count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production notices per source, largest first, ranked."""
    return count_op(table(spark, data_dir, "notices_live", "source_name"))


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production documents sharing a (notice id, source URL) key, with the count."""
    return find_duplicates(table(spark, data_dir, "notice_files_live", "notice_id", "source_url"), ["notice_id", "source_url"])


def id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and count of production notice ids, the next id and whether ids are dense."""
    return id_range_op(table(spark, data_dir, "notices_live", "id"))


def sample_offending_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` production notices (by id) whose notice id is a UUID."""
    df = table(spark, data_dir, "notices_live", "id", "notice_id", "source_name")
    return sample_rows(df, F.coalesce(is_uuid(F.col("notice_id")), F.lit(False)), ["id"], n)


def stale_open_notices(spark: SparkSession, data_dir: str, today: date | None = None) -> DataFrame:
    """Active notices whose response deadline is before ``today``, with days overdue."""
    today = today or DEFAULT_TODAY
    df = table(spark, data_dir, "notices_live", "global_notice_id", "source_name", "response_deadline", "active")
    day = F.lit(today).cast("date")
    return df.filter((F.col("active") == F.lit(True)) & (F.col("response_deadline") < day)).select(
        "global_notice_id",
        "source_name",
        "response_deadline",
        F.datediff(day, F.col("response_deadline")).cast("int").alias("days_overdue"),
    )


def notice_document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production notice: documents, stored documents, documents with text, deleted documents.

    Documents are counted per notice first (a map-side reduced aggregate, so
    a notice holding a large share of all documents costs one partial row per
    task), then joined one-to-one to the notices.
    """
    docs = table(spark, data_dir, "notice_files_live", "global_notice_id", "blob_url", "is_text_extracted", "is_deleted")
    marker = DEFAULT_SOURCE.upstream_marker
    stored = F.col("blob_url").isNotNull() & (F.col("blob_url") != "") & ~F.col("blob_url").contains(marker)
    per_notice = docs.groupBy("global_notice_id").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(stored).alias("stored"),
        F.count_if(F.col("is_text_extracted") == F.lit(True)).alias("with_text"),
        F.count_if(F.col("is_deleted") == F.lit(True)).alias("deleted"),
    )
    notices = table(spark, data_dir, "notices_live", "global_notice_id")
    joined = notices.join(per_notice, "global_notice_id", "left")
    return joined.select(
        "global_notice_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["docs", "stored", "with_text", "deleted"]],
    )


def find_orphan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production documents whose notice key matches no production notice."""
    docs = table(spark, data_dir, "notice_files_live", "id", "global_notice_id")
    return find_orphans(docs, table(spark, data_dir, "notices_live", "global_notice_id"), "global_notice_id")


def purge_rows(spark: SparkSession, data_dir: str, source_name: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Purge production notices of a source whose ids are UUIDs; write the kept rows.

    Rows with an unknown test (NULL source) stay.  Returns every row's id and
    whether it was removed.
    """
    source_name = source_name or DEFAULT_SOURCE.name
    notices = table(spark, data_dir, "notices_live")
    kept, _removed = purge(notices, uuid_ids_of(source_name))
    write_table(kept, out_dir or work_path(spark, "notices_live_purged"))
    return mark_purge(notices, uuid_ids_of(source_name)).select("id", "removed")


def rewrite_id_prefix(
    spark: SparkSession, data_dir: str, now: datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the old id prefix to the source key in both production tables; write both."""
    src = DEFAULT_SOURCE
    guard = src.key_prefix() + "%"
    now = run_now(now)
    notices = rewrite_keys(table(spark, data_dir, "notices_live"), src.name, OLD_PREFIX, src.key_prefix(), guard, "modified_on", now)
    docs = rewrite_keys(table(spark, data_dir, "notice_files_live"), src.name, OLD_PREFIX, src.key_prefix(), guard, "updated_at", now)
    out_dir = out_dir or work_path(spark, "rewrite")
    write_table(notices.drop("changed"), f"{out_dir}/notices_live")
    write_table(docs.drop("changed"), f"{out_dir}/notice_files_live")
    return notices.select("id", "global_notice_id", "changed")


def clear_leaked_urls(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Blank production blob URLs that still point at the upstream host, and stamp them."""
    docs = table(spark, data_dir, "notice_files_live", "id", "source_name", "blob_url", "updated_at")
    out = clear_op(docs, DEFAULT_SOURCE.name, DEFAULT_SOURCE.upstream_marker, run_now(now))
    return out.select("id", "blob_url", "updated_at")


def renumber_notice_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense production notice ids from 1 by creation time (NULL last), then old id.

    Writes the renumbered ``notices_live`` and ``id_range``: min, max and count of its ids.
    """
    notices = table(spark, data_dir, "notices_live")
    renumbered = renumber(notices, [F.col("created_on").asc_nulls_last(), F.col("old_id").asc()], "id")
    out_dir = out_dir or work_path(spark, "notices_live_renumbered")
    write_table(renumbered.drop("old_id"), f"{out_dir}/notices_live")
    write_table(id_range_op(spark.read.parquet(f"{out_dir}/notices_live").select("id")), f"{out_dir}/id_range")
    return renumbered.select("global_notice_id", "old_id", F.col("id").alias("new_id"))


def read_source_partition(
    spark: SparkSession, data_dir: str, source_name: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Production notices of one source, read back from a copy partitioned by source."""
    source_name = source_name or DEFAULT_SOURCE.name
    out_dir = out_dir or work_path(spark, "notices_live_by_source")
    notices = table(spark, data_dir, "notices_live")
    write_table(notices, out_dir, partition_by=["source_name"])
    # The partition column comes back last; restore the table's column order.
    return read_partitioned(spark, out_dir, source_name).select(*notices.columns)


def clone_staging_table(
    spark: SparkSession, data_dir: str, with_data: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Create a staging copy of the production notices with the loader's columns added; its schema as rows.

    The copy is written, then cloned again from what was written: adding a
    column that is already there does nothing, so both copies have the same
    schema, which is returned.
    """
    adds = [("bid_id", LongType()), ("blob_folder_url", StringType())]
    out_dir = out_dir or work_path(spark, "notices_staging_clone")
    write_table(clone_table(spark, table(spark, data_dir, "notices_live"), with_data, adds), f"{out_dir}/first")
    first = spark.read.parquet(f"{out_dir}/first")
    write_table(clone_table(spark, first, with_data, adds), f"{out_dir}/second")
    second = spark.read.parquet(f"{out_dir}/second")
    return schema_rows(spark, second.schema).select("position", "column_name", "data_type")


def document_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production documents per source, MIME type and document type, with how many are stored and have text.

    One aggregate over the document table (NULL groups kept), reduced map-side.
    """
    docs = table(spark, data_dir, "notice_files_live", "source_name", "mime_type", "document_type", "blob_url", "is_text_extracted")
    marker = DEFAULT_SOURCE.upstream_marker
    stored = F.col("blob_url").isNotNull() & (F.col("blob_url") != "") & ~F.col("blob_url").contains(marker)
    return docs.groupBy("source_name", "mime_type", "document_type").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(stored).alias("stored"),
        F.count_if(F.col("is_text_extracted") == F.lit(True)).alias("with_text"),
    )


def stale_blob_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored objects that no staged or production document row points at, per store folder.

    The folder is the second segment of the store path (the bid or RFP
    folder; ``''`` for paths outside the layout).  The store's paths are
    anti-joined with the distinct document paths of both tables, so no
    content is read.
    """
    store = table(spark, data_dir, "blob_store", "file_path").distinct()
    used = (
        table(spark, data_dir, "notice_files_staging", "file_path")
        .unionByName(table(spark, data_dir, "notice_files_live", "file_path"))
        .filter(F.col("file_path").isNotNull())
        .distinct()
    )
    stale = store.join(used, "file_path", "left_anti")
    parts = F.split(F.col("file_path"), "/")
    folder = F.when(F.size(parts) >= 3, F.get(parts, 1)).otherwise(F.lit(""))
    return stale.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("objects"))


def notice_deadline_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active production notices per response-deadline week (Monday) and agency, to plan review work.

    Notices without a deadline are counted under a NULL week.
    """
    notices = table(spark, data_dir, "notices_live", "agency", "active", "response_deadline")
    week = F.date_trunc("week", F.col("response_deadline")).cast("date")
    return (
        notices.filter(F.col("active") == F.lit(True))
        .groupBy(week.alias("week"), "agency")
        .agg(F.count(F.lit(1)).alias("active_notices"))
    )


def repair_staging_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove staged rows that have a UUID notice id and no source, and number the rest from 1 by creation time.

    Writes both tables, ``by_source`` (rows per source) and ``totals``: per table the rows
    removed, the UUID notice ids left, and the least, greatest and number of the new ids.
    """
    names = {"notices_staging": "created_on", "notice_files_staging": "created_at"}
    tables, moves, totals, sources = {}, [], [], []
    for name, created in names.items():
        kept, removed = purge(table(spark, data_dir, name), null_source_uuid())
        numbered = cut_lineage(renumber(kept, [created, "old_id", "global_notice_id"]))
        tables[name] = numbered.drop("old_id")
        label = F.lit(name).alias("table_name")
        moves.append(numbered.select(label, "global_notice_id", "old_id", F.col("id").alias("new_id")))
        moves.append(removed.select(label, "global_notice_id", F.col("id").alias("old_id"), F.lit(None).cast("long").alias("new_id")))
        counted = numbered.select("id", is_uuid(F.col("notice_id")).alias("uuid"), F.lit(0).alias("gone"))
        counted = counted.unionByName(removed.select(F.lit(None).cast("long").alias("id"), F.lit(False).alias("uuid"), F.lit(1).alias("gone")))
        totals.append(
            counted.agg(
                F.coalesce(F.sum("gone"), F.lit(0)).alias("removed"), F.count_if("uuid").alias("uuid_notice_ids"),
                F.min("id").alias("min_id"), F.max("id").alias("max_id"), F.count("id").alias("rows"),
            ).select(label, "*")
        )
        sources.append(numbered.groupBy("source_name").count().select(label, "source_name", F.col("count").alias("rows")))
    write_reports(
        spark, "repair_staging", out_dir, **tables, totals=reduce(DataFrame.unionByName, totals), by_source=reduce(DataFrame.unionByName, sources)
    )
    return reduce(DataFrame.unionByName, moves)
