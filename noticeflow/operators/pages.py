"""Stored web pages: visible text, anchors, and the link profiles that pick
document links, bid-number links and listing pagination out of them.

Markup is parsed once per page by a per-page helper inside Arrow-batched
``mapInPandas`` / pandas UDFs (``noticeflow.functions.html``); everything
after that - the link profiles, first-per-URL choices, numbering and routing -
is native column expressions and aggregates over the anchor table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from noticeflow.functions import html as page_html
from noticeflow.functions import safe_name, seq_prefix, strip_ws, url_name, url_path

ANCHOR_SCHEMA = "page_url string, pos int, label string, href string, url string, has_pdf_icon boolean"
ANCHOR_COLUMNS = ["page_url", "pos", "label", "href", "url", "has_pdf_icon"]

# Broad document profile: path extensions, label words and href words (all lower case).
DOCUMENT_EXTENSIONS = [".pdf", ".doc", ".docx", ".xls", ".xlsx", ".txt", ".csv", ".zip"]
DOCUMENT_LABEL_WORDS = ["pdf", "word", "doc", "excel", "attachment", "exhibit", "rfp"]
DOCUMENT_HREF_WORDS = ["pdf", "doc", "xls"]
# Pdf profile: what it accepts beyond the strict profile, anywhere in the lower-cased absolute URL.
PDF_URL_WORDS = ["download", "attachment", "document"]
# A whole 4-5 digit number, as bid numbers are written in listing links.
BID_NUMBER_RUN = r"(?U)\b\d{4,5}\b"
# Query keys that mark pagination links of a listing page.
PAGINATION_KEYS = ["page=", "p=", "start=", "offset=", "listing="]
# Extensions kept when naming a file resolved from a page link (else .pdf).
RESOLVED_EXTENSIONS = ["pdf", "doc", "docx", "xls", "xlsx", "zip"]
# Characters of a page's text kept as its preview.
PAGE_PREVIEW_CHARS = 500


def _anchor_rows(batches: Iterator[pd.DataFrame], strip: bool = False) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_url, markup in zip(batch["page_url"], batch["html"]):
            for pos, label, href, url, icon in page_html.anchors(page_url, markup, strip):
                rows.append((page_url, pos, label, href, url, icon))
        yield pd.DataFrame(rows, columns=ANCHOR_COLUMNS)


def anchors(pages: DataFrame, strip: bool = False) -> DataFrame:
    """One row per ``a`` element with an ``href`` of each page, ``pos`` from 1 in document order.

    With ``strip``, white space around an href doesn't count when it is resolved.
    """
    src = pages.select(F.col("url").alias("page_url"), "html")
    return src.mapInPandas(partial(_anchor_rows, strip=strip), ANCHOR_SCHEMA)


def _visible_text(markup: pd.Series) -> pd.Series:
    return markup.map(page_html.visible_text)


def visible_text(markup: Column) -> Column:
    """Visible text of each page (script, style, meta and noscript dropped), Arrow-batched."""
    return pandas_udf(_visible_text, "string")(markup)


def page_text(pages: DataFrame) -> DataFrame:
    """``url, text, preview, length`` of every stored page."""
    with_text = pages.select("url", visible_text(F.col("html")).alias("text"))
    return with_text.select(
        "url",
        "text",
        F.substring("text", 1, PAGE_PREVIEW_CHARS).alias("preview"),
        F.length("text").cast("int").alias("length"),
    )


def usable_href(href: Column, any_case: bool = True) -> Column:
    """False for ``''``, ``#`` and ``javascript`` links (after stripping; ``any_case`` folds case)."""
    h = strip_ws(href)
    js = (F.lower(h) if any_case else h).startswith("javascript")
    return (h != "") & (h != "#") & ~js


def _any_contains(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def is_document_link(label: Column, href: Column, url: Column) -> Column:
    """Broad profile: a document extension, a document word in the label, or one in the raw href."""
    path = F.lower(url_path(url))
    ext_hit = F.lit(False)
    for e in DOCUMENT_EXTENSIONS:
        ext_hit = ext_hit | path.endswith(e)
    return ext_hit | _any_contains(F.lower(label), DOCUMENT_LABEL_WORDS) | _any_contains(
        F.lower(href), DOCUMENT_HREF_WORDS
    )


def is_strict_link(url: Column) -> Column:
    """Strict profile: the URL ends in .pdf, or contains .pdf? or docserver."""
    u = F.lower(url)
    return u.endswith(".pdf") | u.contains(".pdf?") | u.contains("docserver")


def is_pdf_link(url: Column, has_pdf_icon: Column) -> Column:
    """Pdf profile: a strict link, a download word in the URL, or a PDF icon."""
    return is_strict_link(url) | _any_contains(F.lower(url), PDF_URL_WORDS) | has_pdf_icon


def has_bid_number(label: Column, href: Column) -> Column:
    return label.rlike(BID_NUMBER_RUN) | href.rlike(BID_NUMBER_RUN)


def first_per_url(links: DataFrame) -> DataFrame:
    """Keep the anchor with the smallest ``pos`` per ``(page_url, url)`` (a map-side reduced min)."""
    rest = [c for c in links.columns if c not in ("page_url", "url", "pos")]
    best = links.groupBy("page_url", "url").agg(F.min(F.struct("pos", *rest)).alias("_a"))
    return best.select("page_url", "url", *[F.col(f"_a.{c}").alias(c) for c in ["pos", *rest]])


def document_links(anchor_rows: DataFrame) -> DataFrame:
    """Broad-profile document links, first per page and URL; an empty label becomes the URL's file name."""
    kept = anchor_rows.filter(
        usable_href(F.col("href")) & is_document_link(F.col("label"), F.col("href"), F.col("url"))
    )
    first = first_per_url(kept)
    return first.withColumn(
        "label", F.when(F.col("label") == "", url_name(F.col("url"))).otherwise(F.col("label"))
    )


def bid_number_links(anchor_rows: DataFrame) -> DataFrame:
    """Links whose label or raw href holds a whole 4-5 digit number, first per page and URL."""
    kept = anchor_rows.filter(
        usable_href(F.col("href"), any_case=False) & has_bid_number(F.col("label"), F.col("href"))
    )
    first = first_per_url(kept)
    return first.withColumn(
        "label", F.when(F.col("label") == "", strip_ws(F.col("href"))).otherwise(F.col("label"))
    )


def pdf_links(anchor_rows: DataFrame) -> DataFrame:
    """Pdf-profile links, first per page and URL."""
    return first_per_url(anchor_rows.filter(is_pdf_link(F.col("url"), F.col("has_pdf_icon"))))


def strict_links(anchor_rows: DataFrame) -> DataFrame:
    """Strict-profile links, first per page and URL."""
    return first_per_url(anchor_rows.filter(is_strict_link(F.col("url"))))


def resolved_extension(url: Column) -> Column:
    """``.<ext>`` of the URL's last path segment (before ``?``) if a document type, else ``.pdf``."""
    last = F.regexp_extract(F.regexp_replace(url, r"\?.*$", ""), r"([^/]*)$", 1)
    ext = F.lower(F.regexp_extract(last, r"\.([^.]*)$", 1))
    return F.when(ext.isin(RESOLVED_EXTENSIONS), F.concat(F.lit("."), ext)).otherwise(F.lit(".pdf"))


def plan_link_downloads(links: DataFrame) -> DataFrame:
    """Number each page's links from 1 in document order and name their target files.

    The numbering window is per page, and a page's links are bounded by the
    page itself.
    """
    n = F.row_number().over(Window.partitionBy("page_url").orderBy("pos")).cast("int")
    numbered = links.withColumn("n", n)
    label = F.col("label")
    base = F.when(label.isNull() | (label == ""), F.concat(F.lit("doc_"), seq_prefix(F.col("n")))).otherwise(
        safe_name(label, 80)
    )
    name = F.concat(F.lit("resolved_"), seq_prefix(F.col("n")), F.lit("_"), base, resolved_extension(F.col("url")))
    return numbered.select("page_url", "n", "url", name.alias("target_name"))


def route_pages(pages: DataFrame, anchor_rows: DataFrame) -> DataFrame:
    """``listing`` if a page has a bid-number link, else ``detail`` if it has a document link, else ``none``."""
    usable = usable_href(F.col("href"))
    flags = anchor_rows.groupBy("page_url").agg(
        F.max(usable_href(F.col("href"), any_case=False) & has_bid_number(F.col("label"), F.col("href"))).alias("_listing"),
        F.max(usable & is_document_link(F.col("label"), F.col("href"), F.col("url"))).alias("_detail"),
    )
    joined = pages.select("url").join(flags, F.col("url") == F.col("page_url"), "left")
    kind = (
        F.when(F.coalesce(F.col("_listing"), F.lit(False)), F.lit("listing"))
        .when(F.coalesce(F.col("_detail"), F.lit(False)), F.lit("detail"))
        .otherwise(F.lit("none"))
    )
    return joined.select("url", kind.alias("kind"))


def listing_page_links(seeds: DataFrame, anchor_rows: DataFrame) -> DataFrame:
    """One hop from each seed listing page: the seed, its pagination links and numbered page links."""
    seed_anchors = anchor_rows.join(seeds.select(F.col("url").alias("page_url")), "page_url")
    lurl = F.lower(F.col("url"))
    paginated = _any_contains(lurl, PAGINATION_KEYS)
    numbered = F.col("label").rlike(r"(?U)^\d+$") & F.col("url").contains(F.col("page_url"))
    hops = seed_anchors.filter(paginated | numbered).select(F.col("page_url").alias("seed"), "url")
    itself = seeds.select(F.col("url").alias("seed"), F.col("url").alias("url"))
    return itself.unionByName(hops).distinct()
