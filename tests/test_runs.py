"""Written outputs of the collection run and the staging clone, on the smallest table set."""

from __future__ import annotations

from pyspark.sql import functions as F

from noticeflow.jobs.common import table
from noticeflow.jobs.runs import load_staging_run
from noticeflow.jobs.tables import clone_staging_table
from noticeflow.plans.collect import collect_run
from noticeflow.source import STATE_FINANCE


def test_clone_adds_columns_once_and_is_empty(spark, data_root, tmp_path):
    rows = clone_staging_table(spark, f"{data_root}/sf0.001", out_dir=str(tmp_path)).collect()
    names = [r.column_name for r in rows]
    assert names.count("bid_id") == 1 and names.count("blob_folder_url") == 1
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert spark.read.parquet(f"{tmp_path}/second").count() == 0


def test_collection_run_writes_every_output(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    raw = table(spark, d, "portal_bids")
    result = collect_run(
        spark, raw, table(spark, d, "listing_pages"), table(spark, d, "done_keys"), table(spark, d, "fetch_log"),
        STATE_FINANCE, str(tmp_path),
    )
    bids = raw.select("BidID").distinct().count()
    per_bid = spark.read.json(result.records_path)
    assert per_bid.select("bid_id").distinct().count() == bids == per_bid.count()
    assert spark.read.json(result.combined_path).count() == bids
    keys = spark.read.parquet(result.manifest_path)
    assert keys.count() == keys.distinct().count()
    assert table(spark, d, "done_keys").join(keys, "key", "left_anti").count() == 0
    assert result.listed.count() > 0
    counters = result.counters.collect()[0]
    assert counters.processed == bids
    assert counters.skipped + counters.downloaded + counters.failed + counters.not_tried == counters.planned
    paths = [r.p for r in per_bid.select(F.col("_metadata.file_path").alias("p")).collect()]
    folders = {p.split("bid_id=")[1].split("/")[0] for p in paths}
    assert len(folders) == bids


def test_staging_counts_do_not_build_the_batches_again(spark, data_root, tmp_path):
    counts = load_staging_run(spark, f"{data_root}/sf0.001", out_dir=str(tmp_path / "out"))
    assert not [path for path in counts.inputFiles() if "portal_bids" in path]
    assert {r.metric: r.value for r in counts.collect()}["docs_upserted"] > 0
