"""Incremental, restartable load of bid payloads into the notice table.

Payload files land in a folder; a Structured Streaming file source reads the
new ones with the declared payload schema, and each micro-batch is upserted
into the notice table with ``foreachBatch``:

1. the batch is reduced to the latest payload of each bid;
2. it is compared with the payload that each row was last loaded from, so a
   replayed or late file can never move a row back to older values;
3. keys new to the table are inserted as full loader rows; existing keys get
   the payload's text, contact and status columns and ``modified_on = now``.

The table is partitioned by a hash of the key.  A micro-batch reads and
rewrites only the partitions that its newer payloads fall into, through Spark's
dynamic partition overwrite, so a small batch costs a small part of the table.

Each row carries the payload it was loaded from, so applying a batch again
changes nothing.  If a batch fails while its partitions are moved into place,
the stream applies it again after the restart and ends with the same table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from noticeflow.operators.merge import OVERWRITE, merge
from noticeflow.functions import global_id
from noticeflow.operators.normalize import latest_fetch, latest_order, normalize_bids, to_notices
from noticeflow.runtime import stored
from noticeflow.source import Source
from noticeflow.sources.export import TIMESTAMP_FORMAT
from noticeflow.sources.payloads import PAYLOAD_SCHEMA

# Notice columns that a newer payload of an existing key replaces ('' for missing text).
INGEST_UPDATE_COLUMNS = [
    "title", "description_text", "agency", "contact_name", "contact_email", "contact_phone",
    "rfx_status", "bid_status",
]
# The partition of a row, and the payload it was loaded from, ordered as ``latest_fetch`` orders payloads.
BUCKET, APPLIED = "key_bucket", "applied_payload"
BUCKETS = 32


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("global_notice_id"), F.lit(buckets)).cast("int")


def current_table(spark: SparkSession, target_dir: str, initial: DataFrame | None = None) -> DataFrame:
    """The table as it is (``initial`` before the first batch)."""
    if _exists(spark, f"{target_dir}/_SUCCESS"):
        return spark.read.parquet(target_dir).drop(BUCKET, APPLIED)
    if initial is None:
        raise FileNotFoundError(f"no table at {target_dir}")
    return initial


def upsert_payload_batch(
    batch: DataFrame, target_dir: str, initial: DataFrame, source: Source, now: datetime, buckets: int = BUCKETS
) -> None:
    """Merge one micro-batch of payloads into the partitions of the table that it touches."""
    spark = batch.sparkSession
    latest = latest_fetch(batch)
    applied = F.struct(*[F.col(c) for c in latest_order(latest)])
    if not _exists(spark, f"{target_dir}/_SUCCESS"):
        first = initial.withColumns({APPLIED: F.lit(None).cast(latest.select(applied).schema[0].dataType), BUCKET: _bucket(buckets)})
        first.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(target_dir)
    table = spark.read.parquet(target_dir)

    keys = batch.select(global_id(source.key, F.col("BidID")).alias("global_notice_id")).filter("global_notice_id IS NOT NULL")
    # At most one value per bucket; the filter prunes the other partitions from the scan.
    current = table.filter(F.col(BUCKET).isin([r[0] for r in keys.select(_bucket(buckets)).distinct().collect()]))
    before = current.select("global_notice_id", F.col(APPLIED).alias("_before"))
    rows = to_notices(normalize_bids(latest.withColumn(APPLIED, applied), source, [APPLIED]), source, now, [APPLIED])
    rows = rows.filter("global_notice_id IS NOT NULL").join(before, "global_notice_id", "left")
    newer = rows.filter(F.col("_before").isNull() | (F.col(APPLIED) > F.col("_before"))).drop("_before")
    newer = stored(newer.withColumn(BUCKET, _bucket(buckets)))
    touched = [r[0] for r in newer.select(BUCKET).distinct().collect()]
    if not touched:
        return
    merged = merge(
        table.filter(F.col(BUCKET).isin(touched)),
        newer,
        ["global_notice_id"],
        policies={c: OVERWRITE for c in [*INGEST_UPDATE_COLUMNS, APPLIED]},
        stamps={"modified_on": F.lit(now).cast("timestamp")},
    )
    # A dynamic overwrite moves its partitions into place after all of them are written, so it may read what it replaces.
    merged = merged.repartition(BUCKET)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(target_dir)


def start_notice_ingest(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    initial: DataFrame,
    source: Source,
    now: datetime,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` (JSON-lines payload files, any depth) into ``target_dir``.

    ``buckets`` partitions the table when its first batch creates it; a
    partition should fit in a task, and the number stays as it is from then on.
    """
    reader = (
        spark.readStream.schema(PAYLOAD_SCHEMA)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.json(landing_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, _: upsert_payload_batch(df, target_dir, initial, source, now, buckets)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
