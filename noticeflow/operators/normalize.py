"""Normalising portal payloads into bids, and bids into notice and document rows.

Portal payloads arrive with PascalCase fields, dates wrapped as
``/Date(ms)/`` and nested attachment, item and award arrays.  The operators
here are pure projections (plus one aggregate for the latest fetch), so they
pipeline inside one stage and never shuffle except where a bid's fetches are
reduced to one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.functions import (
    date_part,
    global_id,
    http_url,
    notice_base_type,
    notice_type,
    portal_date,
    safe_name,
    seq_prefix,
    strip_ws,
    url_path,
    utc_minute,
)
from noticeflow.source import Source

# The portal fields that identify a fetch, then the tie-breakers among rows
# fetched at the same instant (greatest wins; NULL is lowest).
_LATEST_ORDER = ["fetched_at", "BidDescription", "BidStatus"]


def latest_order(raw: DataFrame) -> list[str]:
    """The payload columns in the order that tells which of two fetches is the later one."""
    return [*_LATEST_ORDER, *[c for c in raw.columns if c not in ["BidID", *_LATEST_ORDER]]]


def latest_fetch(raw: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per ``BidID``: its latest fetch.

    The greatest ``fetched_at`` wins; ties between different rows go to the
    greatest ``BidDescription``, then ``BidStatus`` (code-point order, NULL
    lowest), then the remaining fields, so the choice is deterministic.
    Exact repeats count once.  It is a ``max(struct)`` aggregate, reduced
    map-side, so a bid fetched very often does not overload one task.  The
    struct holds every column on purpose: fetches that tie on time, text and
    status still resolve the same way in every job, whichever fields it uses.
    """
    aggs = [F.max(F.struct(*[F.col(c) for c in latest_order(raw)])).alias("_latest")]
    if with_versions:
        aggs.append(F.count_distinct("fetched_at").cast("int").alias("versions"))
    reduced = raw.groupBy("BidID").agg(*aggs)
    cols = [F.col("BidID")] + [F.col(f"_latest.{c}").alias(c) for c in raw.columns if c != "BidID"]
    if with_versions:
        cols.append(F.col("versions"))
    return reduced.select(*cols)


def clean_attachments(attachments: Column) -> Column:
    """Attachments without a URL (NULL or ``''``) removed, order kept; NULL -> empty."""
    arr = F.coalesce(attachments, F.array())
    kept = F.filter(arr, lambda a: a["Url"].isNotNull() & (a["Url"] != ""))
    return F.transform(
        kept,
        lambda a: F.struct(
            a["AttachmentID"].alias("attachment_id"),
            a["Description"].alias("description"),
            a["Url"].alias("url"),
        ),
    )


def detail_url(source: Source, bid_id: Column) -> Column:
    return F.concat(
        F.lit(source.detail_url_prefix()), bid_id.cast("string"), F.lit(source.detail_query)
    )


def normalize_bids(raw: DataFrame, source: Source, keep: Sequence[str] = ()) -> DataFrame:
    """Rename portal fields, convert dates, build the detail URL and clean the arrays.

    One output row per input row.  Text fields are copied unchanged (NULL
    stays NULL); the loader turns missing text into ``''`` later.  Columns in
    ``keep`` follow as they are.
    """
    items = F.transform(
        F.coalesce(F.col("Items"), F.array()),
        lambda i: F.struct(
            i["CategoryNumber"].alias("category_number"),
            i["CategoryDescription"].alias("category_description"),
        ),
    )
    awards = F.transform(
        F.coalesce(F.col("AwdVendor"), F.array()),
        lambda a: F.struct(
            a["VendorName"].alias("vendor_name"),
            a["VendorNumber"].alias("vendor_number"),
            a["AwardDate"].alias("award_date"),
            a["AwardAmount"].alias("award_amount"),
            a["FundingSource"].alias("funding_source"),
        ),
    )
    return raw.select(
        F.col("BidID").alias("bid_id"),
        F.col("BidNumber").alias("smart_number"),
        F.col("ObjectID").alias("rfx_number"),
        F.col("BidStatus").alias("rfx_status"),
        F.col("BidType").alias("rfx_type"),
        F.col("Agency").alias("agency"),
        F.col("BidDescription").alias("description"),
        F.col("MajorProcurementCategory").alias("major_procurement_category"),
        F.col("SubProcurementCategory").alias("sub_procurement_category"),
        portal_date(F.col("AdvertiseDate")).alias("advertised_date"),
        portal_date(F.col("SubmissionDate")).alias("submission_date"),
        portal_date(F.col("OpeningDate")).alias("opening_date"),
        F.col("BuyerName").alias("contact_name"),
        F.col("BuyerEmail").alias("contact_email"),
        F.col("BuyerPhone").alias("contact_phone"),
        F.col("BuyerFax").alias("contact_fax"),
        detail_url(source, F.col("BidID")).alias("detail_url"),
        F.col("PDFUrl").alias("pdf_url"),
        clean_attachments(F.col("Attachments")).alias("attachments"),
        items.alias("items"),
        awards.alias("awards"),
        F.col("fetched_at"),
        *keep,
    )


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def to_notices(bids: DataFrame, source: Source, now: datetime, keep: Sequence[str] = ()) -> DataFrame:
    """The loader's 37-column notice rows from normalised bids.

    ``active`` is true only for a status equal to ``open`` ignoring case (a
    NULL status loads as inactive); missing text becomes ``''``.  Columns in
    ``keep`` follow as they are.
    """
    ts = F.lit(now).cast("timestamp")
    status = _text("rfx_status")
    return bids.select(
        global_id(source.key, F.col("bid_id")).alias("global_notice_id"),
        F.col("bid_id").cast("string").alias("notice_id"),
        F.col("bid_id").alias("source_bid_id"),
        _text("description").alias("title"),
        _text("description").alias("description_text"),
        notice_type(F.col("rfx_type")).alias("notice_type"),
        notice_base_type(F.col("rfx_type")).alias("notice_base_type"),
        F.col("detail_url").alias("source_url"),
        F.col("detail_url").alias("ui_link"),
        F.lit(source.base_url).alias("base_source_url"),
        F.lit(source.state_code).alias("state_code"),
        F.lit(source.name).alias("source_name"),
        _text("smart_number").alias("solicitation_number"),
        _text("smart_number").alias("smart_number"),
        status.alias("lifecycle_stage"),
        status.alias("rfx_status"),
        status.alias("bid_status"),
        _text("agency").alias("agency"),
        _text("contact_name").alias("contact_name"),
        _text("contact_email").alias("contact_email"),
        _text("contact_phone").alias("contact_phone"),
        _text("contact_fax").alias("contact_fax"),
        _text("rfx_number").alias("rfx_number"),
        _text("rfx_type").alias("rfx_type"),
        _text("pdf_url").alias("pdf_url"),
        F.coalesce(F.lower(F.col("rfx_status")) == "open", F.lit(False)).alias("active"),
        date_part(F.col("advertised_date")).alias("posted_date"),
        date_part(F.col("submission_date")).alias("response_deadline"),
        date_part(F.col("opening_date")).alias("bid_opening_date"),
        utc_minute(F.col("advertised_date")).alias("advertised_datetime"),
        utc_minute(F.col("submission_date")).alias("submission_datetime"),
        utc_minute(F.col("opening_date")).alias("opening_datetime"),
        ts.alias("created_on"),
        ts.alias("modified_on"),
        F.lit(False).alias("is_deleted"),
        F.lit(False).alias("files_processed"),
        F.lit(False).alias("vectors_processed"),
        *keep,
    )


# Extensions kept when naming a downloaded attachment (else .pdf is assumed).
ATTACHMENT_EXTENSIONS = ["pdf", "doc", "docx", "xls", "xlsx", "zip", "txt"]
# Extensions kept when naming a file resolved from a linked page.
RESOLVED_EXTENSIONS = ["pdf", "doc", "docx", "xls", "xlsx"]


def url_extension(url: Column, allowed: list[str]) -> Column:
    """``.<ext>`` from the URL path (before ``?``) if allowed, else ``.pdf``."""
    before_query = F.regexp_replace(url, r"\?.*$", "")
    ext = F.lower(F.regexp_extract(before_query, r"\.([^./]*)$", 1))
    return F.when(ext.isin(allowed), F.concat(F.lit("."), ext)).otherwise(F.lit(".pdf"))


def plan_attachments(bids: DataFrame) -> DataFrame:
    """The attachment files to fetch: ``(bid_id, seq, url, file_name, key)``.

    ``seq`` is the 1-based position among attachments that have a URL;
    ``file_name`` is ``NNN_<safe description, 100 chars><ext>``, with
    ``attachment_NNN`` standing in for a missing description; ``key`` =
    ``<bid_id>:<url>`` is the resume key.
    """
    exploded = bids.select("bid_id", F.posexplode("attachments").alias("pos", "a"))
    seq = (F.col("pos") + 1).cast("int")
    desc = F.col("a.description")
    url = F.col("a.url")
    base = F.when(
        desc.isNull() | (desc == ""), F.concat(F.lit("attachment_"), seq_prefix(seq))
    ).otherwise(safe_name(desc, 100))
    name = F.concat(seq_prefix(seq), F.lit("_"), base, url_extension(url, ATTACHMENT_EXTENSIONS))
    return exploded.select(
        "bid_id",
        seq.alias("seq"),
        url.alias("url"),
        name.alias("file_name"),
        F.concat(F.col("bid_id").cast("string"), F.lit(":"), url).alias("key"),
    )


def document_type(description: Column) -> Column:
    """Type of an attachment from its upper-cased description; ``INFORMAL`` is tested first."""
    up = F.upper(description)
    return (
        F.when(up.contains("INFORMAL"), F.lit("RFQ_Informal"))
        .when(up.contains("RFP"), F.lit("Request_for_Proposal"))
        .when(up.contains("INVITATION"), F.lit("Invitation_for_Bid"))
        .when(up.contains("RFQ"), F.lit("RFQ_Formal"))
    )


def attachments_to_docs(bids: DataFrame) -> DataFrame:
    """Document rows from attachment metadata alone (no files needed)."""
    exploded = bids.select("bid_id", F.posexplode("attachments").alias("pos", "a"))
    desc = F.col("a.description")
    name = F.when(desc.isNull() | (desc == ""), F.concat(F.lit("attachment_"), F.col("a.attachment_id").cast("string"))).otherwise(
        F.substring(desc, 1, 255)
    )
    return exploded.select(
        "bid_id",
        "pos",
        F.col("a.attachment_id").cast("string").alias("attachment_id"),
        name.alias("file_name"),
        document_type(desc).alias("document_type"),
        F.col("a.url").alias("source_url"),
    )


def bid_urls(bids: DataFrame) -> DataFrame:
    """Ordered distinct HTTP(S) URLs of a bid: its form URL, then its attachments."""
    candidates = F.concat(
        F.array(F.col("pdf_url")), F.transform("attachments", lambda a: a["url"])
    )
    kept = F.filter(F.transform(candidates, lambda u: http_url(u)), lambda u: u.isNotNull())
    urls = F.array_distinct(kept)
    return bids.select("bid_id", urls.alias("urls"), F.size(urls).cast("int").alias("n_urls"))


def strip_text(c: Column) -> Column:
    return strip_ws(c)


__all__ = [
    "attachments_to_docs",
    "bid_urls",
    "clean_attachments",
    "detail_url",
    "document_type",
    "latest_fetch",
    "normalize_bids",
    "plan_attachments",
    "to_notices",
    "url_extension",
    "url_path",
]
