"""The collection run over fetched payloads, listings and the fetch log.

Steps: read bid ids from the listing responses; normalise the latest payload
of every fetched bid and export the records (one file set per bid and a
combined set); plan the attachment downloads and drop finished ones;
validate fetched bodies and add finished download keys to the key set;
report run counters.  Every step is a DataFrame job and every output is
written under the run's folder; nothing passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.operators.audit import side_by_side
from noticeflow.operators.downloads import finished_keys, run_counters
from noticeflow.operators.normalize import latest_fetch, normalize_bids, plan_attachments
from noticeflow.runtime import cut_lineage, work_path
from noticeflow.source import Source
from noticeflow.sources.export import export_json
from noticeflow.sources.listing import listing_ids
from noticeflow.sources.manifest import update_manifest
from noticeflow.sources.tables import write_table


@dataclass
class CollectResult:
    bids: DataFrame
    listed: DataFrame
    counters: DataFrame
    records_path: str
    combined_path: str
    manifest_path: str


def collect_run(
    spark: SparkSession,
    raw_bids: DataFrame,
    listing: DataFrame,
    done_keys: DataFrame,
    fetches: DataFrame,
    source: Source,
    out_dir: str | None = None,
) -> CollectResult:
    """Run the collection steps and return the per-bid summary with the written locations."""
    out_dir = out_dir or work_path(spark, "collect")
    listed = listing_ids(listing)
    # The normalised bids feed four outputs; materialise them once.
    bids = cut_lineage(normalize_bids(latest_fetch(raw_bids), source))

    records_path = f"{out_dir}/records"
    combined_path = f"{out_dir}/combined"
    export_json(bids, records_path, partition_by="bid_id")
    export_json(bids, combined_path)

    plan = plan_attachments(bids)
    manifest = update_manifest(done_keys, finished_keys(fetches, raw_bids), ordered=False)
    manifest_path = f"{out_dir}/done_keys"
    write_table(manifest, manifest_path)

    done = done_keys.select("key").distinct().withColumn("_done", F.lit(True))
    per_bid = plan.join(done, "key", "left").groupBy("bid_id").agg(
        F.count(F.lit(1)).alias("_planned"), F.count_if(F.col("_done").isNull()).alias("_pending")
    )
    summary = bids.join(per_bid, "bid_id", "left").select(
        "bid_id",
        "rfx_status",
        "agency",
        "description",
        "advertised_date",
        "submission_date",
        "opening_date",
        F.coalesce(F.col("_planned"), F.lit(0)).cast("int").alias("attachment_count"),
        F.coalesce(F.col("_pending"), F.lit(0)).cast("int").alias("pending_downloads"),
    )
    write_table(listed, f"{out_dir}/listed_ids")
    processed = raw_bids.select("BidID").distinct().agg(F.count(F.lit(1)).alias("processed"))
    counters = side_by_side(processed, run_counters(plan, done_keys, fetches, F.lit(0)).drop("processed"))
    write_table(counters, f"{out_dir}/run_counters")
    return CollectResult(
        summary, spark.read.parquet(f"{out_dir}/listed_ids"), spark.read.parquet(f"{out_dir}/run_counters"),
        records_path, combined_path, manifest_path,
    )
