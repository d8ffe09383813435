"""Jobs over the stored web pages: text, anchors, document and bid-number links,
listing pagination, RFP numbers, page routing and download naming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.jobs.common import table
from noticeflow.operators import pages as ops
from noticeflow.operators.ordering import number_rows

# Listing seed pages of the RFP portal are recognised by this URL part.
LISTING_SEED_MARKER = "/Procurement/rfps?"
# Detail pages of the RFP portal: the path part and the number parameter.
RFP_DETAIL_MARKER = "/Admin/Rfp"
RFP_NUMBER_PATTERN = r"rfpNumber=(\d+)"


def _anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.anchors(table(spark, data_dir, "web_pages", "url", "html"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every stored page with a 500-character preview and its length."""
    return ops.page_text(table(spark, data_dir, "web_pages", "url", "html"))


def extract_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor with an href on each stored page, in document order."""
    return _anchors(spark, data_dir)


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-looking links (broad profile), first per page and URL."""
    return ops.document_links(_anchors(spark, data_dir)).select("page_url", "url", "pos", "label")


def bid_number_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose label or raw href holds a whole 4-5 digit number, first per page and URL."""
    return ops.bid_number_links(_anchors(spark, data_dir)).select("page_url", "url", "label")


def route_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored page classified as a listing, a detail page or neither."""
    pages = table(spark, data_dir, "web_pages", "url", "html")
    return ops.route_pages(pages, ops.anchors(pages))


def listing_seeds(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("url").contains(LISTING_SEED_MARKER)).select("url")


def listing_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """From every seed listing page, the seed plus its pagination and numbered page links."""
    pages = table(spark, data_dir, "web_pages", "url", "html")
    seeds = listing_seeds(pages)
    return ops.listing_page_links(seeds, ops.anchors(pages.join(seeds, "url", "left_semi")))


def rfp_numbers(anchor_rows: DataFrame) -> DataFrame:
    """Distinct RFP numbers linked to detail pages, each with its smallest detail URL."""
    links = anchor_rows.filter(
        F.col("url").contains(RFP_DETAIL_MARKER) & F.col("url").rlike(RFP_NUMBER_PATTERN)
    ).select(F.regexp_extract("url", RFP_NUMBER_PATTERN, 1).alias("rfp_number"), "url")
    return links.groupBy("rfp_number").agg(F.min("url").alias("detail_url"))


def listing_rfp_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFP numbers linked from any stored page, with their detail URLs, numbered in numeric order.

    Numbering is range partitioned on the numeric value, not one global window.
    """
    numbers = rfp_numbers(_anchors(spark, data_dir)).withColumn(
        "_value", F.col("rfp_number").cast("decimal(38,0)")
    )
    ordered = number_rows(numbers, ["_value", "rfp_number"], name="ord")
    return ordered.select(F.col("ord").cast("int").alias("ord"), "rfp_number", "detail_url")


def plan_link_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's strict-profile document links, numbered from 1, with their resolved file names."""
    return ops.plan_link_downloads(ops.strict_links(_anchors(spark, data_dir)))
