"""Jobs over stored JSON records of no fixed shape."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions import bid_number, last_segment, number_tokens, origin
from noticeflow.functions.json_walk import parse, texts
from noticeflow.jobs.common import table, write_reports
from noticeflow.runtime import cut_lineage

# Bid ids inside a record's content, in order of preference.
BID_IN_TEXT = [re.compile(p, re.ASCII | re.IGNORECASE) for p in (r"bidid[_-]?([0-9]+)", r"bid[_-]?([0-9]+)")]

RECORD_TYPE = "valid boolean, bid_id string, urls array<struct<field_name:string,url:string>>"


def _read_record(content: str | None) -> tuple[bool, str | None, list[dict]]:
    try:
        found = texts(parse(content or ""))
    except ValueError:
        return False, None, []
    numbers = (m.group(1) for pattern in BID_IN_TEXT for _, _, text in found if (m := pattern.search(text)))
    # Half of a surrogate pair is valid in JSON but not in a text column.
    urls = [
        {"field_name": field.encode("utf-8", "replace").decode(), "url": text.encode("utf-8", "replace").decode()}
        for kind, field, text in found
        if kind == "value" and text.startswith(("http://", "https://"))
    ]
    return True, next(numbers, None), urls


def read_records(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Of each content, whether it is valid JSON, the bid id it names, and its web addresses with their fields."""
    for contents in batches:
        yield pd.DataFrame([_read_record(c) for c in contents], columns=["valid", "bid_id", "urls"])


def read_all(records: DataFrame) -> DataFrame:
    """``path, valid, bid_id, urls, tokens`` of every record (``path``, ``content``); each content is read once.

    The bid id comes from the file name, else from the folders, else from the
    content.  ``tokens`` are the whole 4-6 digit numbers in path and content.
    """
    folders = F.regexp_replace("path", r"[^/]*\z", "")
    read = records.select("path", F.pandas_udf(read_records, RECORD_TYPE)("content").alias("r"), number_tokens(F.concat_ws(" ", "path", "content")).alias("tokens"))
    bid = F.coalesce(bid_number(last_segment(F.col("path"))), bid_number(folders), "r.bid_id")
    return cut_lineage(read.select("path", "r.valid", bid.alias("bid_id"), "r.urls", "tokens"))


def index_json_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The bid of every stored JSON record and all web addresses in it, in document order, with their websites.

    Records without a bid id are left out.  Also writes ``invalid_records``, the paths of contents that are no valid JSON.
    """
    read = read_all(table(spark, data_dir, "json_records", "path", "content"))
    write_reports(spark, "index_json_records", out_dir, invalid_records=read.filter(~F.col("valid")).select("path"))
    websites = F.array_sort(F.array_distinct(F.transform("urls", lambda u: origin(u["url"]))))
    return read.filter("valid AND bid_id IS NOT NULL").select("path", "bid_id", "urls", F.filter(websites, lambda w: w.isNotNull()).alias("websites"))
