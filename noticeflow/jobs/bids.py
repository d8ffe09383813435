"""Jobs over the portal payloads: latest fetches, normalised bids, notice rows,
attachment plans, URL lists and award totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions import strip_ws
from noticeflow.functions.dates import PORTAL_DATE_PATTERN
from noticeflow.jobs.common import DEFAULT_SOURCE, run_now, table
from noticeflow.operators.normalize import (
    attachments_to_docs,
    bid_urls,
    latest_fetch,
    normalize_bids as normalize_op,
    plan_attachments,
    to_notices,
)
from noticeflow.operators.ordering import number_rows
from noticeflow.operators.similar import closest_sets, letter_words
from noticeflow.runtime import cut_lineage


def latest_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised bids from the latest fetch of each bid."""
    return normalize_op(latest_fetch(table(spark, data_dir, "portal_bids")), DEFAULT_SOURCE)


def latest_bid_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bid: its latest fetch, and how many distinct fetch times it has."""
    raw = table(spark, data_dir, "portal_bids", "BidID", "fetched_at", "BidStatus", "BidDescription")
    return latest_fetch(raw, with_versions=True).select(
        "BidID", "fetched_at", "BidStatus", "BidDescription", "versions"
    )


def normalize_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload normalised (repeats kept), summarised to its scalar fields and array sizes."""
    bids = normalize_op(table(spark, data_dir, "portal_bids"), DEFAULT_SOURCE)
    return bids.select(
        "bid_id",
        "smart_number",
        "rfx_type",
        "advertised_date",
        "detail_url",
        F.size("attachments").cast("int").alias("n_attachments"),
        F.get(F.col("attachments"), 0)["attachment_id"].alias("first_attachment_id"),
        F.size("items").cast("int").alias("n_items"),
        F.size("awards").cast("int").alias("n_awards"),
        "fetched_at",
    )


def notices_from_bids(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """The loader's notice rows for the latest fetch of every bid."""
    notices = to_notices(latest_bids(spark, data_dir), DEFAULT_SOURCE, run_now(now))
    return notices.select(
        "global_notice_id",
        "notice_id",
        "notice_type",
        "notice_base_type",
        "active",
        "posted_date",
        "advertised_datetime",
        "title",
    )


def plan_attachment_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attachment files to fetch for every bid, with sequence, stored name and resume key."""
    return plan_attachments(latest_bids(spark, data_dir))


def docs_from_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document rows built from attachment metadata, typed from the description."""
    return attachments_to_docs(latest_bids(spark, data_dir)).select(
        "bid_id", "attachment_id", "file_name", "document_type", "source_url"
    )


def bid_url_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bid's ordered, distinct HTTP(S) URLs: form URL first, then attachments."""
    return bid_urls(latest_bids(spark, data_dir))


def _awarded(awards: Column) -> Column:
    """The sum of the award amounts; NULL amounts count as nothing."""
    return F.aggregate(
        awards,
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, a: acc + F.coalesce(a["AwardAmount"], F.lit(0)).cast("decimal(38,2)"),
    )


def award_totals_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awarded amounts per agency (trimmed, case-folded) from each bid's latest payload.

    Amounts are summed per bid first, so the agency aggregate sees one row per bid.
    """
    raw = table(spark, data_dir, "portal_bids")
    latest = latest_fetch(raw)
    agency = F.upper(strip_ws(F.coalesce(F.col("Agency"), F.lit(""))))
    awards = F.coalesce(F.col("AwdVendor"), F.array())
    per_bid = latest.select(agency.alias("agency"), (F.size(awards) > 0).alias("awarded"), _awarded(awards).alias("amount"))
    return per_bid.groupBy("agency").agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_if("awarded").alias("awarded_bids"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_award"),
    )


def bid_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and text changes between successive distinct fetches of each bid.

    Fetches are numbered over one total order (bid, time, description,
    status) with range partitioning, then each fetch is joined to the next
    number; no window groups a bid's fetches into one task, so a bid fetched
    very often does not skew the job.  Rows that differ only in other fields
    never change status or text, so distinct (bid, time, text, status) rows
    give the same pairs.
    """
    raw = table(spark, data_dir, "portal_bids", "BidID", "fetched_at", "BidDescription", "BidStatus").distinct()
    numbered = number_rows(raw, ["BidID", "fetched_at", "BidDescription", "BidStatus"], name="n")
    prev = numbered.select(
        F.col("BidID").alias("p_bid"),
        (F.col("n") + 1).alias("p_next"),
        F.col("fetched_at").alias("from_at"),
        F.col("BidStatus").alias("old_status"),
        F.col("BidDescription").alias("old_desc"),
    )
    pairs = numbered.join(prev, (F.col("n") == F.col("p_next")) & (F.col("BidID") == F.col("p_bid")))
    status_changed = ~F.col("old_status").eqNullSafe(F.col("BidStatus"))
    desc_changed = ~F.col("old_desc").eqNullSafe(F.col("BidDescription"))
    return pairs.filter(status_changed | desc_changed).select(
        "BidID",
        "from_at",
        F.col("fetched_at").alias("to_at"),
        "old_status",
        F.col("BidStatus").alias("new_status"),
        desc_changed.alias("description_changed"),
    )


def bid_award_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per awarded vendor (name and number as sent): awards, bids, agencies served and the total amount.

    Awards come from each bid's latest payload; the agency is trimmed and
    upper-cased as in ``award_totals_by_agency``.  One aggregate over the
    exploded awards, reduced map-side; distinct counts are exact.
    """
    raw = table(spark, data_dir, "portal_bids")
    latest = latest_fetch(raw)
    awards = latest.select(
        "BidID",
        F.upper(strip_ws(F.coalesce(F.col("Agency"), F.lit("")))).alias("agency"),
        F.explode(F.coalesce(F.col("AwdVendor"), F.array())).alias("a"),
    )
    return awards.groupBy(F.col("a.VendorName").alias("vendor_name"), F.col("a.VendorNumber").alias("vendor_number")).agg(
        F.count(F.lit(1)).alias("awards"),
        F.count_distinct("BidID").alias("bids"),
        F.count_distinct("agency").alias("agencies"),
        F.coalesce(F.sum("a.AwardAmount"), F.lit(0)).cast("decimal(38,2)").alias("total_award"),
    )


def bid_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moved deadlines and added or withdrawn attachments between successive fetches of each bid.

    Rows of a bid with the same fetch time are one fetch: its deadline is the
    latest among them, its attachments all of theirs.  Fetches are numbered
    over all bids and joined to the next number, so no task gathers the
    history of a bid that is fetched very often.
    """
    raw = table(spark, data_dir, "portal_bids", "BidID", "fetched_at", "SubmissionDate", "Attachments")
    millis = F.regexp_extract("SubmissionDate", PORTAL_DATE_PATTERN, 1).try_cast("long")
    deadline = F.date_trunc("minute", F.timestamp_millis(millis))
    ids = F.filter(F.transform(F.coalesce("Attachments", F.array()), lambda a: a["AttachmentID"]), lambda i: i.isNotNull())
    # One row per attachment keeps the sets of a fetch with very many rows mergeable before the shuffle.
    rows = raw.select("BidID", "fetched_at", deadline.alias("deadline"), F.explode_outer(ids).alias("attachment"))
    fetches = rows.groupBy("BidID", "fetched_at").agg(F.max("deadline").alias("deadline"), F.collect_set("attachment").alias("attachments"))
    numbered = number_rows(fetches, ["BidID", "fetched_at"], name="n")
    before = numbered.select(
        F.col("BidID").alias("_bid"), (F.col("n") + 1).alias("_next"), F.col("fetched_at").alias("from_at"),
        F.col("deadline").alias("old_deadline"), F.col("attachments").alias("_old"),
    )
    pairs = numbered.join(before, (F.col("n") == F.col("_next")) & (F.col("BidID") == F.col("_bid"))).select(
        F.col("BidID").alias("bid_id"), "from_at", F.col("fetched_at").alias("to_at"), "old_deadline", F.col("deadline").alias("new_deadline"),
        F.array_sort(F.array_except("attachments", "_old")).alias("added"), F.array_sort(F.array_except("_old", "attachments")).alias("removed"),
    )
    moved = ~F.col("old_deadline").eqNullSafe(F.col("new_deadline"))
    return pairs.filter(moved | (F.size("added") > 0) | (F.size("removed") > 0))


def comparable_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """What similar work cost before: per open bid the awarded bid with the most similar description.

    Descriptions are compared as sets of words.  Ties go to the latest fetch, then the smallest id; an open bid
    that shares no word with another awarded bid has NULLs.  Bids with the same words are answered together; the
    others are compared block by block.
    """
    raw = table(spark, data_dir, "portal_bids", "BidID", "fetched_at", "BidDescription", "BidStatus", "AwdVendor")
    awards = F.coalesce(F.col("AwdVendor"), F.array())
    total = F.when(F.exists(awards, lambda a: a["AwardAmount"].isNotNull()), _awarded(awards))
    latest = raw.groupBy("BidID").agg(F.max(F.struct("fetched_at", "BidDescription", "BidStatus", total.alias("total"))).alias("l"))
    bids = cut_lineage(latest.select("BidID", "l.fetched_at", letter_words(F.col("l.BidDescription")).alias("words"), "l.BidStatus", "l.total"))

    open_bids = bids.filter(F.lower(strip_ws(F.col("BidStatus"))) == "open").select("BidID", "words")
    # The greatest value is the latest fetch, then the smallest id.
    value = F.struct("fetched_at", (-F.col("BidID")).alias("order"), F.col("BidID").alias("award_bid"), F.col("total").alias("award_total"))
    awarded = bids.filter(F.col("total").isNotNull() & (F.size("words") > 0)).select("words", value.alias("value"))
    best = awarded.groupBy("words").agg(F.max("value").alias("value"))
    rest = awarded.join(best.withColumnRenamed("value", "best"), "words").filter(F.col("value") < F.col("best"))
    second = rest.groupBy("words").agg(F.max("value").alias("second"))
    known = cut_lineage(best.join(second, "words", "left"))

    # A bid with the same words is the best there is, unless it is the open bid itself.
    own = F.col("value.award_bid").eqNullSafe(F.col("BidID"))
    same = open_bids.join(known, "words", "left").select("BidID", "words", F.when(own, F.col("second")).otherwise(F.col("value")).alias("same"))
    same = cut_lineage(same)
    asked = same.filter(F.col("same").isNull() & (F.size("words") > 0)).select("words").distinct()
    near = closest_sets(asked, known.select("words", "value"))
    answered = same.join(near, "words", "left")
    chosen = F.coalesce("same", "value")
    return answered.select(
        F.col("BidID").alias("bid_id"),
        chosen["award_bid"].alias("award_bid"),
        F.when(F.col("same").isNotNull(), F.lit(1.0)).otherwise(F.col("similarity")).alias("similarity"),
        chosen["award_total"].alias("award_total"),
    )
