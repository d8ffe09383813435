"""Properties of the merges on the odd tables: idempotent reruns and preserved columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from noticeflow.jobs.common import table
from noticeflow.operators.merge import OVERWRITE, merge
from noticeflow.operators.upserts import PRESERVED_NOTICE_COLUMNS, promote_docs, promote_notices

NOW = dt.datetime(2026, 7, 1)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_promote_notices_rerun_only_stamps_then_is_stable(spark, data_root):
    """A rerun matches the rows the first run inserted, so it only stamps them; a third run changes nothing."""
    d = f"{data_root}/odd"
    staging, prod = table(spark, d, "notices_staging"), table(spark, d, "notices_live")
    once = promote_notices(staging, prod, None, NOW).cache()
    twice = promote_notices(staging, once, None, NOW).cache()
    assert _same(once.drop("modified_on"), twice.drop("modified_on"))
    assert _same(twice, promote_notices(staging, twice, None, NOW))
    assert once.count() == prod.select("global_notice_id").union(staging.select("global_notice_id")).distinct().count()


def test_promotion_keeps_preserved_columns(spark, data_root):
    d = f"{data_root}/odd"
    staging, prod = table(spark, d, "notices_staging"), table(spark, d, "notices_live")
    merged = promote_notices(staging, prod, None, NOW)
    kept = [c for c in PRESERVED_NOTICE_COLUMNS if c in prod.columns]
    before = prod.select("global_notice_id", *kept)
    after = merged.join(prod.select("global_notice_id"), "global_notice_id", "left_semi").select("global_notice_id", *kept)
    assert _same(before, after)


def test_promote_docs_rerun_only_stamps_then_is_stable(spark, data_root):
    d = f"{data_root}/odd"
    staging, prod = table(spark, d, "notice_files_staging"), table(spark, d, "notice_files_live")
    once = promote_docs(staging, prod, None, NOW).cache()
    twice = promote_docs(staging, once, None, NOW).cache()
    assert _same(once.drop("updated_at"), twice.drop("updated_at"))
    assert _same(twice, promote_docs(staging, twice, None, NOW))


def test_merge_null_keys_never_match_unless_null_safe(spark):
    # Rows made up for the test.
    target = spark.createDataFrame([(None, "t"), ("k", "t")], "key string, v string")
    batch = spark.createDataFrame([(None, "b"), ("k", "b"), ("n", "b")], "key string, v string")
    plain = sorted((r.key is None, r.key or "", r.v) for r in merge(target, batch, ["key"], {"v": OVERWRITE}).collect())
    assert plain == [(False, "k", "b"), (False, "n", "b"), (True, "", "b"), (True, "", "t")]
    safe = merge(target, batch, ["key"], {"v": OVERWRITE}, null_safe=True)
    assert sorted((r.key or "", r.v) for r in safe.collect()) == [("", "b"), ("k", "b"), ("n", "b")]
    assert safe.filter(F.col("key").isNull()).count() == 1


def test_blank_staged_url_keeps_production_value_when_asked(spark):
    # A failed upload left an empty URL in staging; both rows are made up for the test.
    schema = "global_notice_id string, file_name string, notice_id string, blob_url string, file_size_bytes long, updated_at timestamp"
    prod = spark.createDataFrame([("g1", "a.pdf", "1", "https://store/a.pdf", 5, None)], schema)
    staged = spark.createDataFrame([("g1", "a.pdf", "1", "", None, None)], schema)
    plain = promote_docs(staged, prod, None, NOW).collect()[0]
    assert plain.blob_url == "" and plain.file_size_bytes == 5
    guarded = promote_docs(staged, prod, None, NOW, blank_is_null=True).collect()[0]
    assert guarded.blob_url == "https://store/a.pdf" and guarded.file_size_bytes == 5


def test_numbering_does_not_depend_on_partitioning(spark, data_root):
    from noticeflow.jobs.bids import bid_status_changes
    from noticeflow.jobs.tables import renumber_notice_ids

    d = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            renumbered = sorted(tuple(r) for r in renumber_notice_ids(spark, d).collect())
            changes = sorted(
                (r.BidID, str(r.to_at), str(r.from_at), r.old_status or "", r.new_status or "", r.description_changed)
                for r in bid_status_changes(spark, d).collect()
            )
            results.append((renumbered, changes))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
    new_ids = sorted(r[2] for r in results[0][0])
    assert new_ids == list(range(1, len(new_ids) + 1))
