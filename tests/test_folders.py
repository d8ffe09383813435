"""Folder upserts and file-to-link matching on small tables built here (made up for the test)."""

from __future__ import annotations

import datetime as dt

from noticeflow.operators.upserts import upsert_null_safe_folders

NOW = dt.datetime(2026, 7, 1)
SCHEMA = "id long, rfp_number string, bid_id long, detail_page_url string, scraped_from_website string, blob_folder_url string, updated_at timestamp"


def test_null_safe_folder_upsert(spark):
    target = spark.createDataFrame(
        [(1, "100", None, "d", "s", "b", None), (2, "100", 7, "d", "s", "b", None), (5, "200", None, "d", "s", "b", None)],
        SCHEMA,
    )
    batch = spark.createDataFrame(
        [("100", None, "D", "S", "B"), ("300", None, "D", "S", "B"), ("300", 4, "D", "S", "B"), ("200", 9, "D", "S", "B")],
        "rfp_number string, bid_id long, detail_page_url string, scraped_from_website string, blob_folder_url string",
    )
    table, result = upsert_null_safe_folders(target, batch, NOW)
    got = {(r.rfp_number, r.bid_id): (r.id, r.inserted) for r in result.collect()}
    assert got == {("100", None): (1, False), ("200", 9): (6, True), ("300", 4): (7, True), ("300", None): (8, True)}
    rows = {r.id: r for r in table.collect()}
    assert rows[1].blob_folder_url == "B" and rows[1].updated_at == NOW
    assert rows[2].blob_folder_url == "b" and rows[2].updated_at is None
    assert len(rows) == 6


def test_resolve_notices_by_bid_then_number_then_stub(spark):
    """Notices and folder entries made up for the test."""
    from noticeflow.operators.folders import resolve_notices
    from noticeflow.source import STATE_IT_BUREAU

    notices = spark.createDataFrame(
        [
            (1, "g_bid", "n1", 40001, None, None, NOW, NOW),
            (2, "g_num_b", "n2", None, "555", None, NOW, NOW),
            (3, "g_num_a", "n3", None, "555", None, NOW, NOW),
        ],
        "id long, global_notice_id string, notice_id string, bid_id long, solicitation_number string, "
        "blob_folder_url string, created_on timestamp, modified_on timestamp",
    )
    entries = spark.createDataFrame(
        [("111", 40001, "d", "s", "B1"), ("555", None, "d", "s", "B2"), ("777", None, "d", "s", "B3"), ("777", 9, "d", "s", "B4")],
        "rfp_number string, bid_id long, detail_page_url string, scraped_from_website string, blob_folder_url string",
    )
    later = dt.datetime(2026, 8, 1)
    resolved, new_table = resolve_notices(entries, notices, STATE_IT_BUREAU, later)
    got = {(r.rfp_number, r.bid_id): (r.global_notice_id, r.matched_by) for r in resolved.collect()}
    stub = f"{STATE_IT_BUREAU.key}_rfp_777"
    assert got == {
        ("111", 40001): ("g_bid", "bid_id"),
        ("555", None): ("g_num_b", "solicitation_number"),
        ("777", None): (stub, "new"),
        ("777", 9): (stub, "new"),
    }
    rows = {r.global_notice_id: r for r in new_table.collect()}
    assert rows["g_bid"].blob_folder_url == "B1" and rows["g_bid"].modified_on == later
    assert rows["g_num_a"].blob_folder_url is None and rows["g_num_a"].modified_on == NOW
    assert rows[stub].id == 4 and rows[stub].notice_id == "777" and rows[stub].created_on == later
    assert len(rows) == 4


def test_follow_pointer_pages_links_fallback_and_frontier(spark, tmp_path):
    """Pointer texts and pages made up for the test, written as a small table set."""
    from noticeflow.jobs.links import follow_pointer_pages

    d = str(tmp_path)
    texts = [
        ("file:/data/rfps/BidID_1/001_url.pdf", "See https://a.example.gov/bid/1. and https://b.example.gov/p?x=1 or <https://c.example.gov/gone>", "ok"),
        ("file:/data/rfps/BidID_2/001_spec.pdf", "Request for proposal scope of work terms and conditions vendor " * 20, "ok"),
    ]
    spark.createDataFrame(texts, "path string, text string, status string").write.parquet(f"{d}/file_texts.parquet")
    pages = [
        ("https://a.example.gov/bid/1", '<a href="/f/x.PDF">X</a><a href="/f/x.PDF">again</a><a href="/about">About</a>', None),
        ("https://b.example.gov/p?x=1", '<a href="/about">none here</a>', '<a href="/Download/7">get</a><a href="/DocServer/8">get</a>'),
    ]
    spark.createDataFrame(pages, "url string, html string, rendered_html string").write.parquet(f"{d}/web_pages.parquet")
    got = sorted(
        (r.path.rsplit("/", 2)[1], r.url, r.link_url) for r in follow_pointer_pages(spark, d).collect()
    )
    assert got == [
        ("BidID_1", "https://a.example.gov/bid/1", "https://a.example.gov/f/x.PDF"),
        ("BidID_1", "https://b.example.gov/p?x=1", "https://b.example.gov/DocServer/8"),
        ("BidID_1", "https://c.example.gov/gone", None),
    ]
