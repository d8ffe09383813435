"""Per-page HTML helpers: visible text and anchors of one stored page.

These run inside Arrow-batched pandas functions on the executors (see
``noticeflow.operators.pages``); Spark distributes the pages, and each call
handles one page's markup with the standard library's tolerant parser.

The parser keeps a stack of open elements the way a lenient tree builder
does: an end tag closes the most recent open element of that name and every
element opened after it; an end tag with no open element of its name is
ignored; void elements never open.  Unclosed elements end at the end of the
page, so an unclosed tag never stops the text.  Script and style bodies are
raw text, so markup inside a script is never an element.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
     "track", "wbr"]
)
# Elements whose text is not visible page text.
HIDDEN_ELEMENTS = frozenset(["script", "style", "meta", "noscript"])
# Elements whose text never belongs to an anchor label.
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])


class _Anchor:
    __slots__ = ("depth", "href", "parts", "pdf_icon")

    def __init__(self, depth: int, href: str) -> None:
        self.depth = depth
        self.href = href
        self.parts: list[str] = []
        self.pdf_icon = False


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.hidden = 0
        self.raw = 0
        self.text: list[str] = []
        self.anchors: list[_Anchor] = []
        self.open_anchors: list[_Anchor] = []
        self.pending: list[str] = []

    def flush(self) -> None:
        """End the current text node (adjacent data chunks form one node)."""
        if not self.pending:
            return
        data = "".join(self.pending)
        self.pending = []
        if not self.hidden:
            self.text.append(data)
        if not self.raw:
            for o in self.open_anchors:
                o.parts.append(data)

    def handle_starttag(self, tag, attrs):
        self.flush()
        a = {}
        for k, v in attrs:
            a[k] = "" if v is None else v
        if self.open_anchors:
            if tag == "img" and "pdf" in a.get("src", "").lower():
                for o in self.open_anchors:
                    o.pdf_icon = True
            elif tag == "i" and "pdf" in a.get("class", "").lower():
                for o in self.open_anchors:
                    o.pdf_icon = True
        if tag in VOID_ELEMENTS:
            return
        self.stack.append(tag)
        if tag in HIDDEN_ELEMENTS:
            self.hidden += 1
        if tag in RAW_TEXT_ELEMENTS:
            self.raw += 1
        if tag == "a" and "href" in a:
            anchor = _Anchor(len(self.stack), a["href"])
            self.anchors.append(anchor)
            self.open_anchors.append(anchor)

    def handle_startendtag(self, tag, attrs):
        # <x/> opens and closes at once: it may flag an icon but holds no text.
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self._pop_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        self.flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == tag:
                self._pop_to(i)
                return

    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            tag = self.stack.pop()
            if tag in HIDDEN_ELEMENTS:
                self.hidden -= 1
            if tag in RAW_TEXT_ELEMENTS:
                self.raw -= 1
        depth = len(self.stack)
        while self.open_anchors and self.open_anchors[-1].depth > depth:
            self.open_anchors.pop()

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self.flush()

    def handle_decl(self, decl):
        self.flush()

    def handle_pi(self, data):
        self.flush()

    def unknown_decl(self, data):
        self.flush()


def _parse(html: str | None) -> _PageParser:
    p = _PageParser()
    if html:
        p.feed(html)
        p.close()
        p.flush()
    return p


def visible_text(html: str | None) -> str:
    """Visible text: each text node stripped, non-empty ones joined by newlines in document order."""
    parts = (t.strip() for t in _parse(html).text)
    return "\n".join(t for t in parts if t)


def anchors(page_url: str, html: str | None, strip: bool = False) -> list[tuple[int, str, str, str, bool]]:
    """Every ``a`` element with an ``href``, in document order.

    Returns ``(pos, label, href, url, has_pdf_icon)``: ``pos`` from 1, the
    label is the anchor's text nodes each stripped and joined, ``href`` the
    decoded attribute value as written and ``url`` the href resolved against
    the page URL; with ``strip``, white space around the href is dropped first.
    """
    out = []
    for i, a in enumerate(_parse(html).anchors, start=1):
        label = "".join(s.strip() for s in a.parts)
        try:
            url = urljoin(page_url or "", a.href.strip() if strip else a.href)
        except ValueError:
            url = a.href
        out.append((i, label, a.href, url, a.pdf_icon))
    return out
