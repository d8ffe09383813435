"""Text rules: each case is a text and what the rule makes of it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from noticeflow.functions import is_solicitation, pdf_urls, pointer_columns, portal_date, resolver_urls, scan_urls


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t")).alias("c")).first().c


@pytest.mark.parametrize(
    "text, pdf, resolver",
    [
        ("see https://h.example.gov/a.pdf.", ["https://h.example.gov/a.pdf"], ["https://h.example.gov/a.pdf"]),
        ("<https://h.example.gov/a>", ["https://h.example.gov/a"], ["https://h.example.gov/a"]),
        ("https://h.example.gov/x https://h.example.gov/x", ["https://h.example.gov/x"], ["https://h.example.gov/x"]),
        ("no link here", [], []),
        ("", [], []),
    ],
)
def test_urls_of_documents(spark, text, pdf, resolver):
    assert one(spark, text, pdf_urls) == pdf
    assert one(spark, text, resolver_urls) == resolver


def test_scanned_urls_end_before_extension_and_query(spark):
    assert one(spark, "at https://h.example.gov/doc.pdf?id=1 now", scan_urls) == ["https://h.example.gov/doc"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Request  for\nProposal 12", True), ("This RFP closes soon", True), ("rfps", False),
        ("Notice of SOLICITATION", True), ("meeting minutes", False), ("", False), ("  \n", False),
    ],
)
def test_solicitations(spark, text, expected):
    assert one(spark, text, is_solicitation) is expected


@pytest.mark.parametrize(
    "text, keywords, pointer",
    [
        ("https://h.example.gov/a.pdf", 0, True),
        ("Download: https://h.example.gov/a.pdf", 0, True),
        ("a vendor under contract", 2, False),
        ("", 0, False),
        ("https://h.example.gov/a.pdf " + "vendor contract " * 40, 2, False),
    ],
)
def test_pointer_texts(spark, text, keywords, pointer):
    columns = spark.createDataFrame([(text,)], "t string").select(
        pointer_columns(F.col("t"))["keyword_count"].alias("k"), pointer_columns(F.col("t"))["is_pointer"].alias("p")
    ).first()
    assert (columns.k, columns.p) == (keywords, pointer)


@pytest.mark.parametrize(
    "text, expected",
    [
        (None, None), ("", None), ("soon", "soon"),
        ("/Date(1704067200000)/", "2024-01-01 00:00 UTC"),
        ("/Date(1704067200000-0500)/", "2024-01-01 00:00 UTC"),
        ("/Date(1704067259000)/", "2024-01-01 00:00 UTC"),
        ("/Date()/", "/Date()/"), ("/Date(-1)/", "/Date(-1)/"),
        ("x/Date(1704067200000)/y", "x/Date(1704067200000)/y"),
        ("/Date(1704067200000)/\n", "/Date(1704067200000)/\n"),
    ],
)
def test_portal_dates(spark, text, expected):
    assert one(spark, text, portal_date) == expected
