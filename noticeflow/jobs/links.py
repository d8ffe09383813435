"""Link-following passes over pointer documents and stored pages.

A pointer document is a collected file whose text only points at URLs.  The
passes follow those URLs one or two hops through the stored pages and plan
the downloads they lead to.  Every hop is a join on the page URL against the
anchors of only the pages that are actually referenced (the referenced URLs
are semi-joined to the page table before any markup is parsed), so parsing
cost follows the frontier, not the whole page table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.functions import parent_name, pdf_urls, percent_decode, safe_name, seq_prefix, url_name
from noticeflow.jobs.common import table
from noticeflow.jobs.pages import listing_seeds, rfp_numbers
from noticeflow.jobs.texts import pointer_docs
from noticeflow.operators import pages as ops
from noticeflow.operators.ordering import first_per_key
from noticeflow.runtime import cut_lineage
from noticeflow.sources.files import bid_id_of_folder

# Extensions whose links a linked-file name keeps from the URL.
LINKED_EXTENSIONS = ["pdf", "doc", "docx", "xls", "xlsx", "csv", "txt", "zip"]
# Extensions guessed from a link label, in the order they are tried.
LABEL_EXTENSIONS = ["pdf", "docx", "doc", "xlsx", "xls"]
# Extensions of downloadable files on RFP detail pages.
RFP_FILE_EXTENSIONS = [".pdf", ".doc", ".docx", ".xls", ".xlsx", ".txt"]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "web_pages", "url", "html", "rendered_html")


def referenced(pages: DataFrame, urls: DataFrame, col: str = "url") -> DataFrame:
    """The stored pages whose URL appears in ``urls[col]`` (a semi join, before any parsing)."""
    return pages.join(urls.select(F.col(col).alias("url")).distinct(), "url", "left_semi")


def pointer_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, url``: every URL of every pointer document (resolver profile)."""
    docs = pointer_docs(table(spark, data_dir, "file_texts", "path", "text"))
    return docs.filter("is_pointer").select("path", F.explode("urls").alias("url"))


def page_pdf_links(pages: DataFrame) -> DataFrame:
    """Pdf-profile links of each page; a page without any uses the strict links of its rendered markup.

    The links found in the stored markup are materialised, so the pages are
    parsed once although two branches use them; rendered markup is parsed
    only for pages without links.
    """
    plain = cut_lineage(ops.pdf_links(ops.anchors(pages)))
    with_links = plain.select(F.col("page_url").alias("url")).distinct()
    without = pages.filter(F.col("rendered_html").isNotNull()).join(with_links, "url", "left_anti")
    return plain.unionByName(ops.strict_links(ops.anchors(without.select("url", F.col("rendered_html").alias("html")))))


def follow_pointer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pointer file and URL: the PDF links of the stored page, or NULL when no page is stored."""
    ptr = pointer_urls(spark, data_dir)
    pages = referenced(_pages(spark, data_dir), ptr)
    links = page_pdf_links(pages).select(F.col("page_url"), F.col("url").alias("link_url"))
    stored = pages.select(F.col("url").alias("_stored"))
    flagged = ptr.join(stored, F.col("url") == F.col("_stored"), "left")
    frontier = flagged.filter(F.col("_stored").isNull()).select(
        "path", "url", F.lit(None).cast("string").alias("link_url")
    ).distinct()
    followed = flagged.filter(F.col("_stored").isNotNull()).join(
        links, F.col("url") == F.col("page_url")
    ).select("path", "url", "link_url")
    return followed.unionByName(frontier)


def resolve_pointer_documents_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the PDFs linked from the pages behind pointer documents, skipping finished keys.

    Per pointer file and URL the page's PDF links are numbered from 1 and
    named ``resolved_NNN_<label><ext>`` inside the pointer file's folder; the
    work key is ``<bid id>:<link url>`` for bid folders.  ``status`` is
    ``done`` when the key is already in the resume key set, else ``pending``.
    """
    ptr = pointer_urls(spark, data_dir)
    pages = referenced(_pages(spark, data_dir), ptr)
    planned = ops.plan_link_downloads(page_pdf_links(pages)).select(
        "page_url", "n", F.col("url").alias("link_url"), "target_name"
    )
    bid_id = bid_id_of_folder(parent_name(F.col("path")))
    rows = ptr.join(planned, F.col("url") == F.col("page_url")).select(
        "path",
        bid_id.alias("bid_id"),
        "page_url",
        "n",
        "link_url",
        F.concat(F.regexp_replace(F.col("path"), r"[^/]*$", ""), F.col("target_name")).alias("target_path"),
        F.concat(bid_id.cast("string"), F.lit(":"), F.col("link_url")).alias("key"),
    )
    done = table(spark, data_dir, "done_keys", "key").distinct().withColumn("_done", F.lit(True))
    return rows.join(done, "key", "left").select(
        "path", "bid_id", "page_url", "n", "link_url", "target_path", "key",
        F.when(F.col("_done").isNotNull(), F.lit("done")).otherwise(F.lit("pending")).alias("status"),
    )


def linked_file_name(label: Column, url: Column, index: Column) -> Column:
    """Name of a file downloaded from a detail page link.

    ``NNN_<decoded URL file name>`` when the URL names a document; else the
    label made safe (cut to 120, dots and spaces trimmed) with an extension
    guessed from the label, or ``.bin``; with no label ``NNN_document_<n>.bin``.
    """
    decoded = percent_decode(url_name(url))
    ext = F.lower(F.regexp_extract(decoded, r"(?<=.)\.([^.]*)$", 1))
    clean = F.regexp_replace(
        F.substring(F.regexp_replace(label, r'[\\/:*?"<>|]', "_"), 1, 120), r"^[. ]+|[. ]+$", ""
    )
    guessed = F.lit(".bin")
    for e in reversed(LABEL_EXTENSIONS):
        guessed = F.when(F.lower(label).contains(e), F.lit(f".{e}")).otherwise(guessed)
    prefix = F.concat(seq_prefix(index), F.lit("_"))
    return (
        F.when(ext.isin(LINKED_EXTENSIONS), F.concat(prefix, decoded))
        .when(clean != "", F.concat(prefix, clean, guessed))
        .otherwise(F.concat(prefix, F.lit("document_"), index.cast("string"), F.lit(".bin")))
    )


def two_hop_link_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each pointer URL and plan the documents it leads to, one or two hops away.

    A pointer URL whose page has bid-number links is a listing: each of those
    links is a detail page, and its document links (broad profile) are
    planned into ``documents/<bid label>/``.  A page with document links and
    no bid-number links is itself the detail page, planned into
    ``documents/``.  Links are numbered per detail page in document order.
    Pointer and detail URLs without a stored page are returned once with no
    link (route ``frontier``): the pages to fetch next.
    """
    texts = table(spark, data_dir, "file_texts", "path", "text")
    docs = pointer_docs(texts).filter("is_pointer").select("path")
    ptr = texts.join(docs, "path", "left_semi").select(
        "path", F.explode(pdf_urls(F.col("text"))).alias("pointer_url")
    )
    all_pages = table(spark, data_dir, "web_pages", "url", "html")
    first_pages = referenced(all_pages, ptr, "pointer_url")
    first_anchors = cut_lineage(ops.anchors(first_pages))
    bid_links = ops.bid_number_links(first_anchors).select(
        F.col("page_url").alias("pointer_url"), F.col("url").alias("detail_url"), F.col("label").alias("bid_label")
    )
    direct = ops.document_links(first_anchors)
    listing_pages = bid_links.select("pointer_url").distinct()
    direct_detail = direct.join(listing_pages, F.col("page_url") == F.col("pointer_url"), "left_anti").select(
        F.col("page_url").alias("pointer_url"),
        F.col("page_url").alias("detail_url"),
        F.lit("detail").alias("route"),
        F.lit("documents").alias("dest_folder"),
        "url", "pos", "label",
    )
    second_pages = referenced(all_pages, bid_links, "detail_url")
    second_docs = ops.document_links(ops.anchors(second_pages))
    via_listing = bid_links.join(second_docs, F.col("detail_url") == F.col("page_url")).select(
        "pointer_url",
        "detail_url",
        F.lit("listing").alias("route"),
        F.concat(F.lit("documents/"), F.substring(F.regexp_replace("bid_label", r"[^a-zA-Z0-9_\-]", "_"), 1, 60)).alias(
            "dest_folder"
        ),
        "url", "pos", "label",
    )
    plan = direct_detail.unionByName(via_listing)
    n = F.row_number().over(Window.partitionBy("pointer_url", "detail_url", "dest_folder").orderBy("pos")).cast("int")
    numbered = plan.withColumn("n", n)
    named = numbered.select(
        "pointer_url", "route", "detail_url", "n", F.col("url").alias("link_url"), "label",
        F.concat(F.col("dest_folder"), F.lit("/"), linked_file_name(F.col("label"), F.col("url"), F.col("n"))).alias(
            "target_name"
        ),
    )
    wanted = ptr.select("pointer_url", F.col("pointer_url").alias("detail_url")).unionByName(
        bid_links.select("pointer_url", "detail_url")
    ).distinct()
    missing = wanted.join(all_pages.select(F.col("url").alias("detail_url")), "detail_url", "left_anti")
    frontier = missing.select("pointer_url", F.lit("frontier").alias("route"), "detail_url")
    return ptr.join(named.unionByName(frontier, allowMissingColumns=True), "pointer_url").select(
        "path", "pointer_url", "route", "detail_url", "n", "link_url", "label",
        F.concat(F.regexp_replace(F.col("path"), r"[^/]*$", ""), F.col("target_name")).alias("target_path"),
    )


def rfp_listing_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """From every seed listing page, one hop of pagination, the RFP numbers, and their detail pages' files.

    Each RFP number's detail page is the smallest linked detail URL; its
    links whose path ends in a document extension are planned as
    ``<rfp number>/<file name>`` (the URL's file name, else the safe label
    cut to 120, else ``<rfp number>_file``).  A number whose detail page is
    not stored is returned once with no file: the frontier of the next fetch.
    """
    pages = table(spark, data_dir, "web_pages", "url", "html")
    fetched = table(spark, data_dir, "rfp_pages")
    newest = first_per_key(fetched.select("url", "fetched_at", "page_id"), ["url"], ["fetched_at", "page_id"], largest=True)
    details = fetched.join(newest, "page_id", "left_semi").select("url", "html")
    seeds = listing_seeds(pages)
    hop = cut_lineage(ops.listing_page_links(seeds, ops.anchors(pages.join(seeds, "url", "left_semi"))))
    listing = referenced(pages, hop, "url")
    numbers = cut_lineage(rfp_numbers(ops.anchors(listing)))
    elsewhere = pages.join(newest, "url", "left_anti")
    detail_pages = referenced(details.unionByName(elsewhere), numbers, "detail_url")
    anchors = ops.anchors(detail_pages, strip=True)
    path = F.lower(ops.url_path(F.col("url")))
    is_file = F.lit(False)
    for e in RFP_FILE_EXTENSIONS:
        is_file = is_file | path.endswith(e)
    files = anchors.filter(ops.usable_href(F.col("href")) & is_file)
    name = url_name(F.col("url"))
    fallback = F.coalesce(F.nullif(safe_name(F.col("label"), 120), F.lit("")), F.concat(F.col("rfp_number"), F.lit("_file")))
    stored = detail_pages.select(F.col("url").alias("_stored"))
    flagged = numbers.join(stored, F.col("detail_url") == F.col("_stored"), "left")
    joined = flagged.join(files, F.col("detail_url") == F.col("page_url"), "left")
    return joined.select(
        "rfp_number",
        "detail_url",
        F.col("_stored").isNotNull().alias("detail_stored"),
        "pos",
        F.col("url").alias("file_url"),
        F.when(
            F.col("url").isNotNull(),
            F.concat(F.col("rfp_number"), F.lit("/"), F.when(name != "", name).otherwise(fallback)),
        ).alias("target_path"),
    )
