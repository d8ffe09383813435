"""Download bookkeeping: validating fetched bodies, finished keys, pending work and run counters.

Fetching itself happens outside Spark; these operators work on the fetch
log it leaves behind (one row per try) and on the planned work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bodies shorter than this are error stubs, not documents.
MIN_BODY_BYTES = 100
# How much of the body is inspected for an HTML error page when the type says HTML.
HTML_SNIFF_BYTES = 512


def _latin1_prefix(body: Column, n: int) -> Column:
    return F.lower(F.decode(F.substring(body, 1, n), "ISO-8859-1"))


def payload_reason(status: Column, content_type: Column, body: Column) -> Column:
    """Why a fetched body is rejected (``http_error``, ``too_small``, ``html_page``) or ``ok``."""
    sniff = F.regexp_replace(_latin1_prefix(body, HTML_SNIFF_BYTES), r"(?U)^[\s\x1c-\x1f]+", "")
    html_typed = F.coalesce(F.lower(content_type).contains("html"), F.lit(False))
    looks_html = sniff.startswith("<!doc") | sniff.startswith("<html")
    head = _latin1_prefix(body, 5)
    return (
        F.when(status != 200, F.lit("http_error"))
        .when(F.length(body) < MIN_BODY_BYTES, F.lit("too_small"))
        .when(html_typed & looks_html, F.lit("html_page"))
        .when(head.isin("<!doc", "<html"), F.lit("html_page"))
        .otherwise(F.lit("ok"))
    )


def validate_payloads(fetches: DataFrame) -> DataFrame:
    """Add ``ok``, ``reason`` and ``reusable`` (ok and strictly more than 100 bytes) to each try."""
    reason = payload_reason(F.col("status"), F.col("content_type"), F.col("body"))
    return fetches.withColumn("reason", reason).withColumns(
        {
            "ok": F.col("reason") == "ok",
            "reusable": (F.col("reason") == "ok") & (F.length("body") > MIN_BODY_BYTES),
        }
    )


def finished_urls(fetches: DataFrame) -> DataFrame:
    """Distinct URLs with a finished try: status 200 and a large enough body that does not begin as HTML.

    Unlike ``validate_payloads`` the content type plays no part, so a body
    with white space before its markup counts as finished.
    """
    body = F.col("body")
    finished = (F.col("status") == 200) & (F.length(body) >= MIN_BODY_BYTES)
    starts_html = _latin1_prefix(body, 5).isin("<!doc", "<html")
    return fetches.filter(finished & ~starts_html).select("url").distinct()


def attachment_urls(raw_bids: DataFrame) -> DataFrame:
    """Distinct ``(bid_id, url)`` pairs of every payload's attachments."""
    return (
        raw_bids.select(F.col("BidID").alias("bid_id"), F.explode("Attachments").alias("a"))
        .select("bid_id", F.col("a.Url").alias("url"))
        .filter(F.col("url").isNotNull())
        .distinct()
    )


def finished_keys(fetches: DataFrame, raw_bids: DataFrame) -> DataFrame:
    """Keys ``<bid_id>:<url>`` of downloads with a finished try; a shared URL gives one key per bid."""
    done = finished_urls(fetches)
    pairs = attachment_urls(raw_bids).join(done, "url")
    return pairs.select(F.concat(F.col("bid_id").cast("string"), F.lit(":"), F.col("url")).alias("key"))


def pending_work(plan: DataFrame, done_keys: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Planned downloads that are neither finished (key in ``done_keys``) nor already on disk.

    ``existing`` lists ``target`` paths of usable files already collected.
    Both removals are anti joins against distinct key sets.
    """
    left = plan.join(done_keys.select("key").distinct(), "key", "left_anti")
    if existing is not None:
        left = left.join(
            existing.select(F.col("target").alias("_target")).distinct(),
            F.col("target_path") == F.col("_target"),
            "left_anti",
        )
    return left


def run_counters(plan: DataFrame, done_keys: DataFrame, fetches: DataFrame, processed: Column) -> DataFrame:
    """Counters of a download pass over ``plan`` (with ``key`` and ``url``).

    skipped: key already done; downloaded: an accepted try; failed: tries but
    none accepted; not_tried: the rest.  The four add up to ``planned``.
    """
    tries = validate_payloads(fetches).groupBy("url").agg(
        F.count(F.lit(1)).alias("tries"), F.count_if("ok").alias("accepted")
    )
    done = done_keys.select("key").distinct().withColumn("_done", F.lit(True))
    flagged = plan.join(done, "key", "left").join(tries, "url", "left")
    is_done = F.col("_done").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("planned"),
        F.count_if(is_done).alias("skipped"),
        F.count_if(~is_done & (F.coalesce(F.col("accepted"), F.lit(0)) > 0)).alias("downloaded"),
        F.count_if(~is_done & (F.coalesce(F.col("tries"), F.lit(0)) > 0) & (F.coalesce(F.col("accepted"), F.lit(0)) == 0)).alias("failed"),
        F.count_if(~is_done & F.col("tries").isNull()).alias("not_tried"),
    ).select(processed.alias("processed"), "planned", "skipped", "downloaded", "failed", "not_tried")
