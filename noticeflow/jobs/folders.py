"""Jobs that link collected RFP-number folders and their files to bids, page links and notices.

The RFP portal's files are collected into ``.../<run>/<rfp number>/<file>``
folders.  A folder is linked to a bid through the number found in the bid's
text, a file to page links through its decoded file name, and a folder to a
notice by bid id, then solicitation number, else a new stub notice.  Every
link is an equi-join on a derived key (number, token or file name), with the
many side reduced to one row per key first (a map-side ``min``), so a number
shared by many bids never fans out.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.functions import last_segment, match_name, origin, parent_name, percent_decode, rfp_number, url_name
from noticeflow.functions.text import number_tokens
from noticeflow.jobs.bids import latest_bids
from noticeflow.jobs.common import table, write_reports
from noticeflow.jobs.pages import RFP_DETAIL_MARKER, RFP_NUMBER_PATTERN
from noticeflow.jobs.payload_urls import string_fields
from noticeflow.jobs.records import read_all
from noticeflow.operators import pages as ops
from noticeflow.operators.normalize import bid_urls, latest_fetch
from noticeflow.functions import file_ext, mime_type, quote_path
from noticeflow.jobs.common import run_now
from noticeflow.operators.folders import resolve_notices
from noticeflow.operators.merge import attach_large
from noticeflow.operators.ordering import first_per_key
from noticeflow.operators.uniqueness import insert_if_absent
from noticeflow.operators.upserts import number_missing_ids
from noticeflow.runtime import cut_lineage, work_path
from noticeflow.source import DOCUMENT_STORE, STATE_IT_BUREAU
from noticeflow.sources.files import RFP_TREE
from noticeflow.sources.tables import write_table

# The collected folder tree of the RFP portal.
RFP_TREE_MARKER = "/itb_rfps/"
# File types linked from RFP detail pages.
RFP_LINK_EXTENSIONS = [".pdf", ".doc", ".docx", ".xls", ".xlsx", ".txt"]


def rfp_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, folder, file_name`` of the files collected into RFP-number folders."""
    files = table(spark, data_dir, "bid_files", "path").filter(F.col("path").contains(RFP_TREE_MARKER))
    return files.select("path", parent_name(F.col("path")).alias("folder"), last_segment(F.col("path")).alias("file_name"))


def bid_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bid_id, number``: the RFP number found in each bid's latest description, number and object id."""
    latest = latest_fetch(table(spark, data_dir, "portal_bids"))
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in ["BidDescription", "BidNumber", "ObjectID"]])
    return latest.select(F.col("BidID").alias("bid_id"), rfp_number(text).alias("number")).filter(
        F.col("number").isNotNull()
    )


def folder_bids(folders: DataFrame, numbers: DataFrame) -> DataFrame:
    """Each folder with the smallest bid whose number equals its name, and the number of such bids."""
    per_number = numbers.groupBy("number").agg(
        F.min("bid_id").alias("bid_id"), F.count(F.lit(1)).cast("int").alias("candidates")
    )
    joined = folders.join(per_number, F.col("folder") == F.col("number"), "left")
    return joined.select("folder", "bid_id", F.coalesce(F.col("candidates"), F.lit(0)).alias("candidates"))


def map_folders_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match RFP-number folders to bids by the number found in the bid's text."""
    folders = rfp_files(spark, data_dir).select("folder").distinct()
    return folder_bids(folders, bid_numbers(spark, data_dir))


URL_TYPE = "array<struct<field_name:string,url:string>>"


def token_index(postings: DataFrame) -> DataFrame:
    """The first record (by ``source``, then ``record``) that holds each token, as ``token, source, record, bid_id``.

    ``postings`` has one row per record with its ``tokens``.  A token that most
    records share is reduced to one of them before the shuffle.
    """
    found = postings.select(F.explode("tokens").alias("token"), F.struct("source", "record", "bid_id").alias("r"))
    return found.groupBy("token").agg(F.min("r").alias("r")).select("token", "r.*")


def map_files_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every RFP-folder file, found by the folder's number in an index of all records, with its web addresses.

    Stored JSON records come first (by path), then the latest portal payloads
    (by bid id); records that name no bid are not indexed.
    """
    stored = read_all(table(spark, data_dir, "json_records", "path", "content")).filter("valid AND bid_id IS NOT NULL")
    stored = stored.select(F.lit("json_records").alias("source"), F.col("path").alias("record"), "bid_id", "urls", "tokens")
    latest = latest_fetch(table(spark, data_dir, "portal_bids"))
    pairs = F.filter(string_fields(latest.schema), lambda p: p["value"].startswith("http://") | p["value"].startswith("https://"))
    text = F.to_json(F.struct(*[F.col(c) for c in latest.columns if c != "fetched_at"]))
    bid = F.col("BidID").cast("string")
    payloads = latest.select(
        F.lit("portal_bids").alias("source"), F.lpad(bid, 20, "0").alias("record"), bid.alias("bid_id"), pairs.cast(URL_TYPE).alias("urls"), number_tokens(text).alias("tokens")
    )
    records = cut_lineage(stored.unionByName(payloads))
    files = rfp_files(spark, data_dir)
    mapped = files.join(token_index(records), F.col("folder") == F.col("token"), "left")
    urls = records.select(F.struct("source", "record").alias("_record"), "urls")
    mapped = attach_large(mapped.withColumn("_of", F.struct("source", "record")), urls.withColumnRenamed("_record", "_of"), "_of")
    return mapped.select(
        "path", F.col("folder").alias("rfp_number"), "file_name", "source", F.regexp_replace("record", "^0+(?=[0-9])", "").alias("record"), "bid_id",
        F.coalesce("urls", F.array().cast(URL_TYPE)).alias("urls"),
    )


def is_rfp_file(path: Column) -> Column:
    """Whether a path ends in one of the file types of the RFP portal, in any case."""
    return F.lower(path).rlike("(" + "|".join(e.replace(".", r"\.") for e in RFP_LINK_EXTENSIONS) + r")\z")


def page_file_links(pages: DataFrame) -> DataFrame:
    """``folder, name_key, link_url``: every document link on the stored detail pages of RFP numbers.

    ``folder`` is the number in the page's URL; ``pos`` orders a page's links.
    """
    number = F.regexp_extract("url", RFP_NUMBER_PATTERN, 1)
    anchors = ops.anchors(pages.filter(F.col("url").contains(RFP_DETAIL_MARKER) & (number != "")), strip=True)
    links = ops.first_per_url(anchors.filter(ops.usable_href(F.col("href")) & is_rfp_file(ops.url_path(F.col("url")))))
    return links.select(
        F.regexp_extract("page_url", RFP_NUMBER_PATTERN, 1).alias("folder"), "page_url", "pos",
        F.col("url").alias("link_url"), match_name(percent_decode(url_name(F.col("url")))).alias("name_key"),
    )


def match_file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each RFP-folder file with the links of the same decoded name on its number's detail page, else its bid's URLs.

    ``matched_by`` is ``page_link`` or ``bid_url``; a file with neither is
    returned once with a NULL URL.  ``rank`` orders a file's URLs.
    """
    files = rfp_files(spark, data_dir).withColumn("name_key", match_name(F.col("file_name")))
    # Detail pages are stored apart from the other pages; one met among those counts too.
    pages = table(spark, data_dir, "rfp_pages", "url", "html").unionByName(table(spark, data_dir, "web_pages", "url", "html"))
    links = page_file_links(pages).groupBy("folder", "name_key", "link_url").agg(
        F.min(F.struct("page_url", "pos")).alias("_first")
    )
    by_page = files.join(links, ["folder", "name_key"]).select(
        "path", F.col("link_url").alias("url"), F.lit("page_link").alias("matched_by"),
        F.col("_first.page_url").alias("_o1"), F.col("_first.pos").alias("_o2"),
    )
    unmatched = files.join(by_page.select("path").distinct(), "path", "left_anti")
    bids = folder_bids(files.select("folder").distinct(), bid_numbers(spark, data_dir))
    urls = bid_urls(latest_bids(spark, data_dir)).select(F.col("bid_id").alias("_bid"), "urls")
    by_bid = (
        unmatched.join(bids, "folder", "left")
        .join(urls, F.col("bid_id") == F.col("_bid"), "left")
        .select("path", F.posexplode_outer("urls").alias("_o2", "url"))
        .select(
            "path", "url",
            F.when(F.col("url").isNotNull(), F.lit("bid_url")).alias("matched_by"),
            F.lit(None).cast("string").alias("_o1"), "_o2",
        )
    )
    rows = by_page.unionByName(by_bid)
    folder_bid = bids.select("folder", "bid_id")
    out = files.select("path", "folder", "file_name").join(rows, "path").join(folder_bid, "folder", "left")
    return out.select(
        "path", "folder", "file_name", "bid_id", "url", origin(F.col("url")).alias("origin"), "matched_by",
        F.dense_rank().over(Window.partitionBy("path").orderBy("_o1", "_o2", "url")).alias("rank"),
    )


DIRECT_URL_TYPE = "array<struct<direct_download_url:string,parent_website_url:string>>"


def mapping_report(matches: DataFrame, numbers_detail: DataFrame) -> DataFrame:
    """Nest file matches into one report entry per folder.

    ``matches`` is the output of ``match_file_links``; ``numbers_detail``
    has ``folder, detail_page_url`` for folders whose detail page is known.
    Each entry has the matched bid, its detail page, the website files were
    taken from and the files, sorted by name, each with its ordered URLs.
    Groups are a folder's files and a file's URLs: bounded by one folder.
    """
    per_file = matches.groupBy("folder", "path", "file_name", "bid_id").agg(
        F.sort_array(
            F.collect_list(
                F.when(
                    F.col("url").isNotNull(),
                    F.struct("rank", F.col("url").alias("direct_download_url"), F.col("origin").alias("parent_website_url")),
                )
            )
        ).alias("_urls"),
        F.max(F.col("matched_by") == "page_link").alias("_from_page"),
        F.min(F.when(F.col("matched_by") == "page_link", F.struct("rank", "origin"))).alias("_page_origin"),
    )
    file_struct = F.struct(
        F.col("file_name"),
        F.col("path").alias("file_path"),
        F.transform("_urls", lambda u: F.struct(u["direct_download_url"], u["parent_website_url"])).cast(
            DIRECT_URL_TYPE
        ).alias("direct_download_urls"),
    )
    per_folder = per_file.groupBy("folder").agg(
        F.first("bid_id", ignorenulls=True).alias("bid_id"),
        F.sort_array(F.collect_list(file_struct)).alias("_files"),
        F.min("_page_origin").alias("_page_origin"),
    )
    src = STATE_IT_BUREAU
    default_detail = F.concat(F.lit(src.detail_url_prefix()), F.col("folder"))
    joined = per_folder.join(numbers_detail, "folder", "left")
    return joined.select(
        F.col("folder").alias("subdirectory"),
        F.col("folder").alias("rfp_number"),
        "bid_id",
        F.coalesce(F.col("detail_page_url"), default_detail).alias("detail_page_url"),
        F.coalesce(F.col("_page_origin.origin"), origin(F.coalesce(F.col("detail_page_url"), default_detail))).alias(
            "scraped_from_website"
        ),
        F.col("_files").alias("downloaded_files"),
    )


def download_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested report per RFP folder: matched bid, detail page, website and each file's direct URLs.

    The detail page is the matched bid's detail URL, else the RFP portal's
    page for the number.
    """
    matches = match_file_links(spark, data_dir)
    bids = latest_bids(spark, data_dir).select(F.col("bid_id").alias("_bid"), F.col("detail_url").alias("detail_page_url"))
    folder_bid = matches.select("folder", "bid_id").distinct()
    detail = folder_bid.join(bids, F.col("bid_id") == F.col("_bid")).select("folder", "detail_page_url")
    return mapping_report(matches, detail)


def flatten_report(report: DataFrame, store_prefix: str) -> DataFrame:
    """One row per file name of a report entry with files: its first URL and its store path.

    A file that several runs collected stands once, with the URLs of the run that has any.
    """
    files = report.select("subdirectory", "bid_id", F.explode("downloaded_files").alias("f"))
    url = F.get(F.col("f.direct_download_urls"), 0)["direct_download_url"]
    files = files.groupBy("subdirectory", "bid_id", F.col("f.file_name").alias("file_name")).agg(F.min(url).alias("source_url"))
    owner = F.when(F.col("bid_id").isNotNull(), F.col("bid_id").cast("string")).otherwise(
        F.concat(F.lit("rfp_"), F.col("subdirectory"))
    )
    return files.select(
        "subdirectory",
        "file_name",
        "bid_id",
        "source_url",
        F.concat(F.lit(f"{store_prefix}/"), owner, F.lit("/"), "file_name").alias("target_path"),
    )


def flatten_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder report flattened to one row per downloaded file with its store path."""
    return flatten_report(download_mapping_report(spark, data_dir), STATE_IT_BUREAU.store_prefix)


# Unique keys of the staged document table, checked in this order on insert.
STAGED_DOC_UNIQUE_KEYS = [["global_notice_id", "file_name"], ["notice_id", "attachment_id"], ["blob_url"]]


def folder_entries(files: DataFrame, notices: DataFrame) -> DataFrame:
    """One entry per RFP folder: its number, the bid id already recorded for it, and its URLs."""
    known = notices.filter(F.col("rfp_number").isNotNull() & F.col("bid_id").isNotNull()).groupBy(
        F.col("rfp_number").alias("_num")
    ).agg(F.min("bid_id").alias("bid_id"))
    folders = files.select(F.col("folder").alias("rfp_number")).distinct()
    return with_urls(folders.join(known, F.col("rfp_number") == F.col("_num"), "left"))


def with_urls(entries: DataFrame) -> DataFrame:
    """Folder entries (``rfp_number``, ``bid_id``) with the folder's detail page, website and store folder."""
    src = STATE_IT_BUREAU
    store = F.concat(F.lit(DOCUMENT_STORE.url_prefix()), F.lit(f"{src.store_prefix}/rfp_"), "rfp_number", F.lit("/"))
    return entries.select(
        "rfp_number", "bid_id", F.concat(F.lit(src.detail_url_prefix()), "rfp_number").alias("detail_page_url"),
        F.lit(src.base_url).alias("scraped_from_website"), store.alias("blob_folder_url"),
    )


def resolve_notices_for_folders(
    spark: SparkSession, data_dir: str, now: datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """The staged notice of every RFP folder: by its bid, else by solicitation number, else a new stub.

    Writes the notice table with the stubs and the folders' store URLs.
    """
    folders = rfp_files(spark, data_dir).select("folder").distinct()
    bids = folder_bids(folders, bid_numbers(spark, data_dir))
    entries = with_urls(bids.select(F.col("folder").alias("rfp_number"), "bid_id"))
    resolved, notices = resolve_notices(entries, table(spark, data_dir, "notices_staging"), STATE_IT_BUREAU, run_now(now))
    write_table(notices, out_dir or work_path(spark, "notices_staging"))
    return resolved.select("rfp_number", "bid_id", "matched_by", "matched_notice")


def sync_rfp_folders_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per RFP with a stored detail page, its files: ``missing`` from the folder, ``collected``, or no longer listed (``unlisted``).

    The newest page counts and the folders of all runs together.  Names are
    compared as ``match_file_links`` does.  Writes ``plan``: the files to
    fetch, with the path each belongs at.
    """
    pages = table(spark, data_dir, "rfp_pages").withColumn("rfp_number", F.nullif(F.regexp_extract("url", RFP_NUMBER_PATTERN, 1), F.lit("")))
    stored = pages.filter("rfp_number IS NOT NULL").select("rfp_number", "page_id", "fetched_at")
    newest = first_per_key(stored, ["rfp_number"], ["fetched_at", "page_id"], largest=True)
    # Pages are chosen without their markup; only the newest ones are parsed.
    anchors = ops.anchors(pages.join(newest.select("page_id"), "page_id", "left_semi"), strip=True)
    listed = anchors.filter(is_rfp_file(ops.url_path(F.col("url")))).select(
        F.regexp_extract("page_url", RFP_NUMBER_PATTERN, 1).alias("rfp_number"), match_name(url_name(F.col("url"))).alias("name"), "pos", "url"
    )
    listed = listed.groupBy("rfp_number", "name").agg(F.min(F.struct("pos", "url"))["url"].alias("url"))
    tree = f"^{RFP_TREE}[^/]+/([^/]+)/([^/]+)\\z"
    files = table(spark, data_dir, "bid_files", "path").filter(F.col("path").rlike(tree) & is_rfp_file(F.col("path")))
    files = files.select(F.regexp_extract("path", tree, 1).alias("rfp_number"), match_name(F.regexp_extract("path", tree, 2)).alias("name"))
    files = files.distinct().join(newest.select("rfp_number"), "rfp_number", "left_semi").withColumn("collected", F.lit(True))
    both = listed.join(files, ["rfp_number", "name"], "full")
    state = F.when(F.col("url").isNull(), "unlisted").when(F.col("collected"), "collected").otherwise("missing")
    out = cut_lineage(both.select("rfp_number", "name", state.alias("state"), "url"))
    plan = out.filter("state = 'missing'").select("rfp_number", "url", F.concat_ws("/", "rfp_number", "name").alias("target_path"))
    write_reports(spark, "sync_rfp_folders", out_dir, plan=plan)
    return out


def folder_documents(files: DataFrame, resolved: DataFrame, now: datetime) -> DataFrame:
    """Document rows for the files of resolved folders, stored under ``notices/rfp_<number>/``."""
    src = STATE_IT_BUREAU
    ts = F.lit(now).cast("timestamp")
    joined = files.join(resolved.select(F.col("rfp_number").alias("folder"), "global_notice_id"), "folder")
    store_path = F.concat(F.lit(f"{src.store_prefix}/rfp_"), F.col("folder"), F.lit("/"), F.col("file_name"))
    return joined.select(
        "path",
        F.col("folder").alias("notice_id"),
        "global_notice_id",
        F.lit(src.name).alias("source_name"),
        F.lit(src.state_code).alias("state_code"),
        "file_name",
        store_path.alias("file_path"),
        F.concat(F.lit(DOCUMENT_STORE.url_prefix()), quote_path(store_path)).alias("blob_url"),
        F.lit("").alias("source_url"),
        F.col("length").alias("file_size_bytes"),
        mime_type(file_ext(F.col("file_name")), with_images=True).alias("mime_type"),
        F.concat(F.lit("rfp_"), F.col("folder"), F.lit("_"), F.substring(F.sha2(F.col("file_name"), 256), 1, 8)).alias(
            "attachment_id"
        ),
        F.col("file_name").alias("attachment_description"),
        *[F.lit(False).alias(c) for c in ["is_text_extracted", "is_vector", "is_deleted", "is_analysed", "requires_login"]],
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


def upload_rfp_folders_run(
    spark: SparkSession, data_dir: str, now: datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Attach every RFP folder to a notice (creating stubs) and insert its files as documents.

    Documents are inserted in path order unless they break a unique key of
    the staged document table; both staged tables are written as new
    versions.  Returns one row per file with its notice and insert outcome.
    """
    now = run_now(now)
    files = rfp_files(spark, data_dir).join(table(spark, data_dir, "bid_files", "path", "length"), "path")
    notices = table(spark, data_dir, "notices_staging")
    resolved, new_notices = resolve_notices(folder_entries(files, notices), notices, STATE_IT_BUREAU, now)
    docs = folder_documents(files, resolved, now)
    staged = table(spark, data_dir, "notice_files_staging")
    decided = insert_if_absent(staged, docs, STAGED_DOC_UNIQUE_KEYS, "path")
    out = out_dir or work_path(spark, "rfp_folders")
    write_table(new_notices, f"{out}/notices_staging")
    accepted = decided.filter("accepted").drop("path", "accepted", "broken_key")
    new_docs = number_missing_ids(staged.unionByName(accepted, allowMissingColumns=True), ["global_notice_id", "file_name"])
    write_table(new_docs, f"{out}/notice_files_staging")
    outcome = decided.select("path", "notice_id", "global_notice_id", "accepted", "broken_key")
    return outcome.join(resolved.select(F.col("rfp_number").alias("notice_id"), "matched_by"), "notice_id").select(
        "path", F.col("notice_id").alias("rfp_number"), "global_notice_id", "matched_by", "accepted", "broken_key"
    )
