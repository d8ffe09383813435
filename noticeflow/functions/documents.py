"""Per-file text extraction for the structured formats: CSV, Word and Excel.

Called from an Arrow-batched pandas function on the executors, one body at a
time; plain-text types never reach Python (they decode natively in Spark),
and PDF and legacy Excel bodies need an external extractor.
"""

from __future__ import annotations

import csv
import io
import zipfile
from xml.etree import ElementTree

_W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_S = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_R = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


# A cell may be as long as its file.
csv.field_size_limit(2**31 - 1)


def _text_of(body: bytes) -> str:
    try:
        return body.decode("utf-8")
    except UnicodeDecodeError:
        return body.decode("latin-1")


def csv_text(body: bytes) -> str:
    """Non-empty cells, row by row, joined by newlines."""
    rows = csv.reader(io.StringIO(_text_of(body), newline=""))
    return "\n".join(cell for row in rows for cell in row if cell)


def docx_text(body: bytes) -> str:
    """Text of the body's own paragraphs (those inside tables left out), joined by newlines."""
    with zipfile.ZipFile(io.BytesIO(body)) as z:
        root = ElementTree.fromstring(z.read("word/document.xml"))
    paragraphs = []
    for p in root.iterfind(f"{_W}body/{_W}p"):
        paragraphs.append("".join(t.text or "" for t in p.iter(f"{_W}t")))
    return "\n".join(paragraphs)


def xlsx_text(body: bytes) -> str:
    """Every non-empty cell value of every sheet, in sheet then cell order, joined by newlines."""
    values = []
    with zipfile.ZipFile(io.BytesIO(body)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_S}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_S}t")))
        sheets = sorted(
            (n for n in names if n.startswith("xl/worksheets/sheet") and n.endswith(".xml")),
            key=lambda n: int("".join(ch for ch in n if ch.isdigit()) or 0),
        )
        for name in sheets:
            for c in ElementTree.fromstring(z.read(name)).iter(f"{_S}c"):
                kind = c.get("t")
                if kind == "inlineStr":
                    v = "".join(t.text or "" for t in c.iter(f"{_S}t"))
                else:
                    node = c.find(f"{_S}v")
                    v = None if node is None else node.text
                    if v is not None and kind == "s":
                        v = shared[int(v)]
                if v is not None and v != "":
                    values.append(v)
    return "\n".join(values)


EXTRACTORS = {"csv": csv_text, "docx": docx_text, "xlsx": xlsx_text}


def extract(ext: str, body: bytes | None) -> tuple[str, str]:
    """``(text, status)`` of one body of a structured type; a failing parse gives ``('', 'error')``."""
    if body is None or len(body) == 0:
        return "", "ok"
    try:
        return EXTRACTORS[ext](bytes(body)), "ok"
    except Exception:
        return "", "error"
