"""Attaching collected RFP folders to notices.

A folder entry (RFP number, optional bid id and its URLs) is matched to a
notice by bid id, else by solicitation number (of several notices the one with
the smallest id), else a stub notice is created under a key derived from the RFP
number, so a rerun creates the same stub.  Matched notices take the entry's
blob folder URL; stubs are inserted with ids above the table's maximum.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.operators.merge import last_per_key
from noticeflow.operators.ordering import number_rows
from noticeflow.runtime import cut_lineage
from noticeflow.source import Source


def stub_key(source: Source, rfp_number) -> F.Column:
    return F.concat(F.lit(f"{source.key}_rfp_"), rfp_number)


def resolve_notices(
    entries: DataFrame, notices: DataFrame, source: Source, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Resolve folder entries to notices; returns ``(resolved entries, new notice table)``.

    ``entries`` has ``rfp_number, bid_id, detail_page_url,
    scraped_from_website, blob_folder_url``.  Resolved entries add
    ``global_notice_id``, ``matched_by`` (``bid_id``,
    ``solicitation_number`` or ``new``) and ``matched_notice``, NULL if new.
    """
    ts = F.lit(now).cast("timestamp")
    first = F.min(F.struct("id", "global_notice_id"))["global_notice_id"]
    by_bid = notices.filter(F.col("bid_id").isNotNull()).groupBy(F.col("bid_id").alias("_bid")).agg(first.alias("_by_bid"))
    by_num = notices.filter(F.col("solicitation_number").isNotNull()).groupBy(
        F.col("solicitation_number").alias("_num")
    ).agg(first.alias("_by_num"))
    # A stub's key is free unless another notice happens to have it; then part of its digest is added.
    own_key = stub_key(source, F.col("rfp_number"))
    taken = notices.select(F.col("global_notice_id").alias("_taken")).distinct()
    key = F.when(F.col("_taken").isNull(), own_key).otherwise(F.concat(own_key, F.lit("_"), F.substring(F.sha2(own_key, 256), 1, 8)))
    joined = entries.join(by_bid, F.col("bid_id") == F.col("_bid"), "left").join(
        by_num, F.col("rfp_number") == F.col("_num"), "left"
    ).join(taken, own_key == F.col("_taken"), "left")
    resolved = joined.select(
        *entries.columns,
        F.coalesce("_by_bid", "_by_num", key).alias("global_notice_id"),
        F.coalesce("_by_bid", "_by_num").alias("matched_notice"),
        F.when(F.col("_by_bid").isNotNull(), F.lit("bid_id"))
        .when(F.col("_by_num").isNotNull(), F.lit("solicitation_number"))
        .otherwise(F.lit("new"))
        .alias("matched_by"),
    )
    resolved = cut_lineage(resolved)

    # Matched notices take the folder URL of the last entry (by number, then bid id) that reached them.
    updates = last_per_key(
        resolved.filter(F.col("matched_by") != "new").select("global_notice_id", "blob_folder_url", "rfp_number", "bid_id"),
        ["global_notice_id"],
        ["rfp_number", F.coalesce(F.col("bid_id"), F.lit(-1))],
    ).select(F.col("global_notice_id").alias("_g"), F.col("blob_folder_url").alias("_folder"))
    touched = notices.join(updates, F.col("global_notice_id") == F.col("_g"), "left")
    hit = F.col("_g").isNotNull()
    updated = touched.select(
        *[
            F.when(hit, F.col("_folder")).otherwise(F.col(c)).alias(c) if c == "blob_folder_url"
            else F.when(hit, ts).otherwise(F.col(c)).alias(c) if c == "modified_on"
            else F.col(c)
            for c in notices.columns
        ]
    )

    stubs = last_per_key(
        resolved.filter(F.col("matched_by") == "new"),
        ["global_notice_id"],
        ["rfp_number", F.coalesce(F.col("bid_id"), F.lit(-1))],
    )
    values = {
        "global_notice_id": F.col("global_notice_id"),
        "notice_id": F.col("rfp_number"),
        "solicitation_number": F.col("rfp_number"),
        "rfp_number": F.col("rfp_number"),
        "bid_id": F.col("bid_id"),
        "source_name": F.lit(source.name),
        "state_code": F.lit(source.state_code),
        "source_url": F.col("detail_page_url"),
        "detail_page_url": F.col("detail_page_url"),
        "description_url": F.col("scraped_from_website"),
        "scraped_from_website": F.col("scraped_from_website"),
        "blob_folder_url": F.col("blob_folder_url"),
        "created_on": ts,
        "modified_on": ts,
        "updated_at": ts,
        "active": F.lit(False),
        "is_deleted": F.lit(False),
        "files_processed": F.lit(False),
        "vectors_processed": F.lit(False),
    }
    stub_rows = stubs.select(
        *[
            (values[f.name] if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in notices.schema.fields
            if f.name != "id"
        ]
    )
    max_id = notices.agg(F.max("id")).collect()[0][0] or 0
    numbered = number_rows(stub_rows, ["global_notice_id"], start=max_id + 1, name="id")
    table = updated.unionByName(numbered.select(*notices.columns))
    return resolved, table
