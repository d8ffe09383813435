"""Column functions against their plain-Python definitions, including odd values.

Ids, URLs and file names here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import quote

from pyspark.sql import functions as F

from noticeflow.functions import percent_decode, portal_date, quote_path
from noticeflow.jobs.links import linked_file_name


def test_portal_date(spark):
    values = ["/Date(1704067200000)/", "/Date(1704067259999-0500)/", "", None, "soon", "/Date(-5)/"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(portal_date(F.col("v")).alias("d")).collect()]
    assert got == ["2024-01-01 00:00 UTC", "2024-01-01 00:00 UTC", None, None, "soon", "/Date(-5)/"]


def test_quote_path_matches_urllib(spark):
    paths = ["notices/40125/001_Addendum 1.pdf", "notices/1/a&b+c*~(x).pdf", "notices/2/ünï.pdf"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r.q for r in df.select(quote_path(F.col("p")).alias("q")).collect()]
    assert got == [quote(p, safe="/~") for p in paths]


def test_percent_decode_keeps_plus_and_stray_percent(spark):
    values = ["Spec%20Sheet.docx", "a+b.pdf", "100%.pdf", "%E2%82%AC.pdf"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(percent_decode(F.col("v")).alias("d")).collect()]
    assert got == ["Spec Sheet.docx", "a+b.pdf", "100%.pdf", "€.pdf"]


def test_linked_file_name_rules(spark):
    rows = [
        ("Anything", "https://h.example.gov/f/Spec%20A.PDF?x=1", 1),
        ("Price sheet (excel xlsx)", "https://h.example.gov/get?id=2", 2),
        (" .Notes. ", "https://h.example.gov/get?id=3", 3),
        ("", "https://h.example.gov/get?id=4", 4),
    ]
    df = spark.createDataFrame(rows, "label string, url string, n int")
    got = [r.name for r in df.select(linked_file_name(F.col("label"), F.col("url"), F.col("n")).alias("name")).collect()]
    assert got == ["001_Spec A.PDF", "002_Price sheet (excel xlsx).xlsx", "003_Notes.bin", "004_document_4.bin"]


def test_timestamps_are_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    row = spark.sql("select timestamp'2024-01-01 00:00:00' as t").collect()[0]
    assert row.t == dt.datetime(2024, 1, 1)
