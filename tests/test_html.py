"""The page parser and the page jobs on small pages built here (made up for the test)."""

from __future__ import annotations

from noticeflow.functions.html import anchors, visible_text
from noticeflow.operators import pages as ops

PAGE_URL = "https://portal.example.gov/bids/detail/7?x=1"

PAGE = """<!DOCTYPE html><html><head><title>Bid &amp; more</title>
<meta name="d" content="skip"><style>p { color: red }</style>
<script>var s = '<a href="/in-script.pdf">no</a>';</script></head>
<body><h1> RFP 21154 </h1><p>Intro <b>bold</b> text<!-- note -->after</p>
<a href="/files/21154/amend_0.PDF">Amendment 0</a>
<a href="docs/Spec%20Sheet.docx"> Spec <b>Sheet</b> </a>
<a href="javascript:void(0)">Print</a><a href="#">Top</a><a href="">empty</a><a>no href</a>
<a href="https://cdn.example.org/icon-only"><i class="fa fa-file-PDF"></i></a>
<a href="/download?id=9"><img src="/img/pdf_icon.png">Exhibit 9 &amp; forms</a>
<div><a href="/files/21154/amend_0.PDF">Amendment 0 again</a>
<a href="/Bid/Details/40424">Bid 40424</a><a href="/list?page=2">2</a>
<a href="/unclosed.pdf">Unclosed <span>label</div>tail<noscript>hidden</noscript>
"""


def test_visible_text_drops_hidden_elements_and_keeps_order():
    text = visible_text(PAGE)
    lines = text.split("\n")
    assert lines[0] == "Bid & more"
    assert "RFP 21154" in lines
    assert "no" not in lines and "hidden" not in text and "color" not in text
    assert lines[lines.index("RFP 21154") + 1 : lines.index("RFP 21154") + 5] == ["Intro", "bold", "text", "after"]
    assert text.endswith("tail")


def test_visible_text_of_empty_and_broken_markup():
    assert visible_text(None) == ""
    assert visible_text("") == ""
    assert visible_text("<p>a<p>b") == "a\nb"


def test_anchors_in_document_order_with_labels_and_urls():
    found = anchors(PAGE_URL, PAGE)
    assert [a[0] for a in found] == list(range(1, len(found) + 1))
    by_href = {a[2]: a for a in found}
    assert "/in-script.pdf" not in by_href
    assert by_href["/files/21154/amend_0.PDF"][3] == "https://portal.example.gov/files/21154/amend_0.PDF"
    assert by_href["docs/Spec%20Sheet.docx"][1] == "SpecSheet"
    assert by_href["docs/Spec%20Sheet.docx"][3] == "https://portal.example.gov/bids/detail/docs/Spec%20Sheet.docx"
    assert by_href[""][3] == PAGE_URL
    assert by_href["https://cdn.example.org/icon-only"][4] is True
    assert by_href["/download?id=9"][4] is True and by_href["/download?id=9"][1] == "Exhibit 9 & forms"
    assert by_href["/unclosed.pdf"][1] == "Unclosedlabel"
    assert len(found) == 11


def _anchor_frame(spark, page=PAGE, url=PAGE_URL):
    pages = spark.createDataFrame([(url, page), ("https://portal.example.gov/empty", "<p>none</p>")], "url string, html string")
    return pages, ops.anchors(pages)


def test_document_links_broad_profile(spark):
    _, a = _anchor_frame(spark)
    rows = {r.url: r for r in ops.document_links(a).collect()}
    assert set(rows) == {
        "https://portal.example.gov/files/21154/amend_0.PDF",
        "https://portal.example.gov/bids/detail/docs/Spec%20Sheet.docx",
        "https://portal.example.gov/download?id=9",
        "https://portal.example.gov/unclosed.pdf",
    }
    assert rows["https://portal.example.gov/files/21154/amend_0.PDF"].label == "Amendment 0"


def test_strict_profile_is_narrower_than_the_pdf_profile(spark):
    page = '<a href="/a.PDF">a</a><a href="/b.pdf?v=1">b</a><a href="/DocServer/3">c</a><a href="/download/4.zip">d</a>'
    _, a = _anchor_frame(spark, page, "https://x.example.gov/")
    assert [r.target_name for r in ops.plan_link_downloads(ops.strict_links(a)).orderBy("n").collect()] == [
        "resolved_001_a.pdf", "resolved_002_b.pdf", "resolved_003_c.pdf",
    ]
    assert [r.target_name for r in ops.plan_link_downloads(ops.pdf_links(a)).orderBy("n").collect()][3:] == ["resolved_004_d.zip"]


def test_pdf_profile_numbering_and_names(spark):
    _, a = _anchor_frame(spark)
    plan = ops.plan_link_downloads(ops.pdf_links(a)).orderBy("n").collect()
    assert [r.n for r in plan] == list(range(1, len(plan) + 1))
    names = [r.target_name for r in plan]
    assert names[0] == "resolved_001_Amendment 0.pdf"
    assert "resolved_002_doc_002.pdf" in names
    assert any(n.startswith("resolved_") and n.endswith("_Exhibit 9 & forms.pdf") for n in names)


def test_bid_number_links_and_routing(spark):
    pages, a = _anchor_frame(spark)
    links = ops.bid_number_links(a).collect()
    assert {r.url for r in links} == {
        "https://portal.example.gov/Bid/Details/40424",
        "https://portal.example.gov/files/21154/amend_0.PDF",
    }
    kinds = {r.url: r.kind for r in ops.route_pages(pages, a).collect()}
    assert kinds == {PAGE_URL: "listing", "https://portal.example.gov/empty": "none"}


def test_listing_page_links_one_hop(spark):
    seed = "https://portal.example.gov/Procurement/rfps?page=1"
    html = f'<a href="?page=2">Next</a><a href="{seed}&start=20">3</a><a href="/other">4</a><a href="/x">x</a>'
    pages = spark.createDataFrame([(seed, html)], "url string, html string")
    out = {(r.seed, r.url) for r in ops.listing_page_links(pages.select("url"), ops.anchors(pages)).collect()}
    assert out == {
        (seed, seed),
        (seed, "https://portal.example.gov/Procurement/rfps?page=2"),
        (seed, f"{seed}&start=20"),
    }


def test_listing_rfp_numbers_numeric_order(spark, tmp_path):
    """Listing pages made up for the test, written as a small web_pages table."""
    from noticeflow.jobs.pages import listing_rfp_numbers

    a = '<a href="/its/Admin/Rfp?rfpNumber=100">100</a><a href="/its/Admin/Rfp?rfpNumber=20&v=2">20</a>'
    b = ('<a href="https://x.example.gov/its/Admin/Rfp?rfpNumber=20">20</a><a href="/its/Admin/Rfp?rfpNumber=3">3</a>'
         '<a href="/its/Admin/Rfp?rfpNumber=0007">7</a><a href="/other?rfpNumber=55">no</a><script>"/Admin/Rfp?rfpNumber=9"</script>')
    spark.createDataFrame(
        [("https://p.example.gov/list?page=1", a), ("https://p.example.gov/list?page=2", b)], "url string, html string"
    ).write.parquet(f"{tmp_path}/web_pages.parquet")
    got = [(r.ord, r.rfp_number, r.detail_url) for r in listing_rfp_numbers(spark, str(tmp_path)).orderBy("ord").collect()]
    assert got == [
        (1, "3", "https://p.example.gov/its/Admin/Rfp?rfpNumber=3"),
        (2, "0007", "https://p.example.gov/its/Admin/Rfp?rfpNumber=0007"),
        (3, "20", "https://p.example.gov/its/Admin/Rfp?rfpNumber=20&v=2"),
        (4, "100", "https://p.example.gov/its/Admin/Rfp?rfpNumber=100"),
    ]
