"""Jobs that keep collected files and production tables in order, on small tables and on repeated runs."""

from __future__ import annotations

import datetime as dt
import json

from noticeflow.functions.json_walk import parse, texts
from noticeflow.jobs import folders, records

NOW = dt.datetime(2026, 1, 1)


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def copy(spark, source, folder, *names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


def test_rfp_folders_are_compared_with_their_newest_page(spark, tmp_path):
    """Pages and files made up for the test."""
    d, url = str(tmp_path), "https://r.example.gov/its/Admin/Rfp?rfpNumber="
    old = '<a href="/f/gone.pdf">x</a>'
    new = '<a href=" /f/A%20b.PDF?x=1 ">x</a><a href="/g/a%20B.pdf">y</a><a href="new.docx">z</a><a href="/about">n</a>'
    pages = [(1, url + "11", old, NOW), (2, url + "11", new, NOW + dt.timedelta(1)), (3, url + "12", None, NOW)]
    save(spark, d, "rfp_pages", pages, "page_id long, url string, html string, fetched_at timestamp")
    paths = ["r1/11/a b.pdf", "r2/11/a b.pdf", "r1/11/gone.pdf", "r1/11/notes.md", "r1/12/x.txt", "r1/13/y.txt"]
    save(spark, d, "bid_files", [(f"file:/data/itb_rfps/{p}",) for p in paths], "path string")
    got = {(r.rfp_number, r.name): (r.state, r.url) for r in folders.sync_rfp_folders_run(spark, d).collect()}
    assert got == {
        ("11", "a b.pdf"): ("collected", "https://r.example.gov/f/A%20b.PDF?x=1"),
        ("11", "new.docx"): ("missing", "https://r.example.gov/its/Admin/new.docx"),
        ("11", "gone.pdf"): ("unlisted", None),
        ("12", "x.txt"): ("unlisted", None),
    }


def test_json_records_are_indexed(spark, tmp_path):
    """Records made up for the test."""
    d = str(tmp_path)
    content = {
        "file:/r/BidID_5/a.json": '{"u": "http://b.example/1", "in": [{"u": "https://a.example:8/x?y"}, "http://not.example"], "u": "http://b.example/2"}',
        "file:/r/bid-9/bidid_8.json": "{}",
        "file:/r/x/c.json": '[{"note": "bid 1, BID-2"}, {"bidid3": 1}]',
        "file:/r/x/none.json": '{"a": 1}',
        "file:/r/BidID_6/cut.json": '{"a": "http://b.exa',
        "file:/r/BidID_6/nan.json": "[NaN]",
    }
    save(spark, d, "json_records", list(content.items()), "path string, content string")
    got = {r.path: (r.bid_id, [(u.field_name, u.url) for u in r.urls], r.websites) for r in records.index_json_records(spark, d, f"{d}/out").collect()}
    assert got == {
        "file:/r/BidID_5/a.json": ("5", [("u", "https://a.example:8/x?y"), ("u", "http://b.example/2")], ["http://b.example", "https://a.example:8"]),
        "file:/r/bid-9/bidid_8.json": ("8", [], []),
        "file:/r/x/c.json": ("3", [], []),
    }
    invalid = {r.path for r in spark.read.parquet(f"{d}/out/invalid_records").collect()}
    assert invalid == {"file:/r/BidID_6/cut.json", "file:/r/BidID_6/nan.json"}


def test_json_texts_come_in_document_order():
    record = parse('{"a": ["x", {"b": "y"}], "c": {"d": null, "e": "z"}, "a2": 7}')
    assert [t for _, _, t in texts(record)] == ["a", "x", "b", "y", "c", "d", "e", "z", "a2"]
