"""The staging load run: repair the staged tables, then load the collected bids and files.

Steps, each a DataFrame job over whole tables:

1. purge staged notices and documents of the source whose ids are UUIDs;
2. rewrite the old key prefix of the source's ids in both tables;
3. upsert the notice row of every collected bid folder (from the latest payload,
   else from the folder's own details file);
4. store the collected files: new objects are appended to the store,
   existing ones are reused and never rewritten;
5. upsert their document rows keyed on store path and source (rows that
   would break a unique key are rejected);
6. blank blob URLs that still point at the upstream host;
7. audit: UUIDs left, and documents sharing a (notice id, source URL) key.

The two staged tables are written as new versions, and the appended store
objects as their own part, in the shared work area;
the run reports one count per metric.  Intermediate tables are checkpointed,
so the counts describe exactly what was written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from noticeflow.jobs.common import DEFAULT_SOURCE, run_now, table
from noticeflow.jobs.files import collected_docs, folder_records, target_path
from noticeflow.jobs.staging import upsert_docs_by_path
from noticeflow.jobs.tables import OLD_PREFIX
from noticeflow.functions import is_uuid
from noticeflow.operators.audit import find_duplicates
from noticeflow.operators.normalize import to_notices
from noticeflow.operators.ordering import first_per_key
from noticeflow.operators.repair import clear_leaked_urls, mark_purge, rewrite_keys, uuid_ids_of
from noticeflow.operators.upserts import number_missing_ids, upsert_notices
from noticeflow.runtime import stored, work_path
from noticeflow.sources.files import bid_files_only, new_objects, scan_files, skipped_folders, store_files
from noticeflow.sources.tables import append_table, write_table


def write_counted(df: DataFrame, path: str, counts: dict[str, Column | None], drop: str | None = None) -> dict[str, int]:
    """Write a table (without the column ``drop``) and return counts of its rows, collected by the write itself."""
    seen = Observation()
    aggs = [(F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(name) for name, cond in counts.items()]
    observed = df.observe(seen, *aggs)
    write_table(observed.drop(drop) if drop else observed, path)
    return {name: int(n) for name, n in seen.get.items()}


def _metrics(df: DataFrame, counts: dict[str, Column | None]) -> DataFrame:
    """Several counts over one DataFrame in a single aggregate, returned as ``(metric, value)`` rows."""
    aggs = [
        (F.count(F.lit(1)) if cond is None else F.count_if(cond)).cast("long").alias(f"_m{i}")
        for i, cond in enumerate(counts.values())
    ]
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(f"_m{i}").alias("value")) for i, n in enumerate(counts)])
    return df.agg(*aggs).select(F.explode(pairs).alias("m")).select("m.metric", "m.value")


def load_staging_run(
    spark: SparkSession, data_dir: str, now: datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Run the staging load over the collected bids and files; returns one row per metric."""
    src = DEFAULT_SOURCE
    now = run_now(now)
    ts = F.lit(now).cast("timestamp")
    out = out_dir or work_path(spark, "staging_load")
    guard = src.key_prefix() + "%"

    # Steps 1-2: purge and re-key, flagged on the whole tables so one aggregate counts both.
    marked_notices = rewrite_keys(
        mark_purge(table(spark, data_dir, "notices_staging"), uuid_ids_of(src.name)),
        src.name, OLD_PREFIX, src.key_prefix(), guard, "modified_on", now,
    )
    marked_docs = rewrite_keys(
        mark_purge(table(spark, data_dir, "notice_files_staging"), uuid_ids_of(src.name)),
        src.name, OLD_PREFIX, src.key_prefix(), guard, "updated_at", now,
    )
    notices = marked_notices.filter(~F.col("removed")).drop("removed", "changed")
    docs = marked_docs.filter(~F.col("removed")).drop("removed", "changed")

    # Step 3: notice rows of every collected bid folder with a record.
    files = table(spark, data_dir, "bid_files", "path", "length", "content")
    records = first_per_key(folder_records(spark, data_dir), ["bid_id"], ["folder"])
    batch = stored(to_notices(records, src, now))
    new_notices = upsert_notices(notices, batch, now)

    # Step 4: store the collected files; only new objects are written.
    collected = bid_files_only(files).withColumn("target_path", target_path(src.store_prefix))
    store = table(spark, data_dir, "blob_store")
    status = stored(store_files(collected, store, overwrite=False))
    added_objects = new_objects(status, collected, ts).select(*store.columns)

    # Steps 5-6: document rows upserted on store path; leaked upstream URLs flagged, then blanked.
    doc_rows = stored(collected_docs(spark, data_dir, now).withColumn("batch_order", F.col("path")).drop("path"))
    upserted, rejected = upsert_docs_by_path(docs, doc_rows, now)
    leaked = F.coalesce((F.col("source_name") == src.name) & F.col("blob_url").contains(src.upstream_marker), F.lit(False))
    new_docs = clear_leaked_urls(upserted.withColumn("leaked", leaked), src.name, src.upstream_marker, now)

    # Step 7: what is written is counted while it is written; only duplicates need the table again.
    uuid = F.coalesce(is_uuid(F.col("notice_id")), F.lit(False))
    numbered_notices = number_missing_ids(stored(new_notices), ["global_notice_id"])
    numbered_docs = number_missing_ids(stored(new_docs), ["global_notice_id", "file_name"])
    written = write_counted(numbered_notices, f"{out}/notices_staging", {"uuid_notice_ids": uuid, "staged_notices": None})
    written |= write_counted(numbered_docs, f"{out}/notice_files_staging", {"leaked_urls_cleared": F.col("leaked"), "staged_docs": None}, drop="leaked")
    append_table(added_objects, f"{out}/blob_store_added")
    written_docs = spark.read.parquet(f"{out}/notice_files_staging")
    skipped = skipped_folders(scan_files(files.select("path", "length"), None))
    parts = [
        _metrics(marked_notices, {"purged_notices": F.col("removed"), "rewritten_notices": F.col("changed") & ~F.col("removed")}),
        _metrics(marked_docs, {"purged_docs": F.col("removed"), "rewritten_docs": F.col("changed") & ~F.col("removed")}),
        _metrics(batch, {"notices_upserted": None}),
        _metrics(doc_rows, {"docs_upserted": None}),
        _metrics(rejected, {"docs_rejected": None}),
        _metrics(status, {
            "blobs_uploaded": F.col("status") == "uploaded",
            "blobs_reused": F.col("status") == "reused",
            "upload_failures": F.col("status") == "failed",
        }),
        skipped.select(F.lit("skipped_folders").alias("metric"), F.col("skipped_folders").cast("long").alias("value")),
        spark.createDataFrame(list(written.items()), "metric string, value long"),
        _metrics(find_duplicates(written_docs, ["notice_id", "source_url"]), {"duplicate_doc_keys": None}),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
