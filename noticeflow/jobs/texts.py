"""Jobs over the text extracted from collected files: solicitation flags,
pointer-document classification and the URLs found in free text.

All of it is native column expressions on one scan of ``file_texts``; the
per-text URL lists are arrays, exploded only where a job returns one row per
URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions import is_blank, is_solicitation, pdf_urls, pointer_columns, scan_urls
from noticeflow.jobs.common import table, write_reports
from noticeflow.operators.audit import side_by_side
from noticeflow.operators.pages import visible_text
from noticeflow.runtime import cut_lineage

# Characters of a text kept as its preview in the scan report.
SCAN_PREVIEW_CHARS = 300


def detect_solicitations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each extracted text reads as a solicitation (blank text never does)."""
    texts = table(spark, data_dir, "file_texts", "path", "text")
    return texts.select("path", is_solicitation(F.col("text")).alias("is_rfp"))


def pointer_docs(texts: DataFrame) -> DataFrame:
    """``path, urls, residual, keyword_count, is_pointer`` for every text."""
    cols = pointer_columns(F.col("text"))
    return texts.select("path", *[c.alias(name) for name, c in cols.items()])


def classify_pointer_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate files that only point at a URL from real documents."""
    classified = pointer_docs(table(spark, data_dir, "file_texts", "path", "text"))
    return classified.select(
        "path",
        F.size("urls").cast("int").alias("url_count"),
        F.col("keyword_count").cast("int").alias("keyword_count"),
        "is_pointer",
    )


def text_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct URLs of each text under the pdf profile, numbered in first-seen order."""
    texts = table(spark, data_dir, "file_texts", "path", "text")
    found = texts.select("path", F.posexplode(pdf_urls(F.col("text"))).alias("pos", "url"))
    return found.select("path", (F.col("pos") + 1).cast("int").alias("pos"), "url")


def scan_rows(texts: DataFrame) -> DataFrame:
    """Per text: solicitation flag, scan-form URLs, preview and blank flag."""
    return texts.select(
        "path",
        is_solicitation(F.col("text")).alias("is_rfp"),
        scan_urls(F.coalesce(F.col("text"), F.lit(""))).alias("urls"),
        F.substring(F.col("text"), 1, SCAN_PREVIEW_CHARS).alias("preview"),
        is_blank(F.col("text")).alias("blank"),
    )


def scan_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per extracted file: solicitation flag, URLs in scan form, a 300-character preview and blank flag.

    Also writes ``url_index`` (one row per scanned URL) and ``totals``.
    """
    # The patterns run over each text once; the reports and the result share the rows.
    rows = cut_lineage(scan_rows(table(spark, data_dir, "file_texts", "path", "text")))
    pages = table(spark, data_dir, "web_pages", "url", "html")
    write_reports(spark, "scan_report", out_dir, url_index=_url_index(rows, pages), totals=_totals(rows))
    return rows


def scan_url_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL index of ``scan_report`` on its own."""
    rows = scan_rows(table(spark, data_dir, "file_texts", "path", "text"))
    return _url_index(rows, table(spark, data_dir, "web_pages", "url", "html"))


def scan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals of ``scan_report`` on their own."""
    return _totals(scan_rows(table(spark, data_dir, "file_texts", "path", "text")))


def _url_index(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Per distinct scanned URL: the first citing file (by path) and the stored page's preview or an error.

    URLs are reduced to one row each with a ``min`` aggregate (map-side), then
    joined once to the stored pages on the URL.
    """
    mentions = rows.select("path", F.explode("urls").alias("url"))
    per_url = mentions.groupBy("url").agg(
        F.min("path").alias("first_file"), F.count(F.lit(1)).alias("mentions")
    )
    cited = pages.join(per_url.select("url"), "url", "left_semi")
    previews = cited.select(
        F.col("url").alias("_page_url"),
        F.substring(visible_text(F.col("html")), 1, SCAN_PREVIEW_CHARS).alias("page_preview"),
    )
    joined = per_url.join(previews, F.col("url") == F.col("_page_url"), "left")
    return joined.select(
        "url",
        "first_file",
        "mentions",
        "page_preview",
        F.when(F.col("_page_url").isNull(), F.lit("no stored page")).alias("error"),
    )


def _totals(rows: DataFrame) -> DataFrame:
    """Totals of the scan: files, solicitation files, distinct URLs and URL mentions."""
    per_file = rows.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("is_rfp").alias("rfp_files"),
        F.sum(F.size("urls")).alias("url_mentions"),
    )
    distinct_urls = rows.select(F.explode("urls").alias("url")).agg(F.count_distinct("url").alias("distinct_urls"))
    return side_by_side(per_file, distinct_urls).select("files", "rfp_files", "distinct_urls", "url_mentions")
