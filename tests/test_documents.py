"""Text extraction from file bodies built here (made up for the test)."""

from __future__ import annotations

import io
import zipfile

from noticeflow.functions.documents import extract

W = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
S = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _zip(files: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


DOCX = _zip({"word/document.xml": f'<w:document xmlns:w="{W}"><w:body><w:p><w:r><w:t>Scope</w:t></w:r>'
             f'<w:r><w:t> of work</w:t></w:r></w:p><w:p><w:r><w:t>Pricing</w:t></w:r></w:p>'
             f'<w:tbl><w:tr><w:tc><w:p><w:r><w:t>cell</w:t></w:r></w:p></w:tc></w:tr></w:tbl></w:body></w:document>'})
XLSX = _zip({
    "xl/sharedStrings.xml": f'<sst xmlns="{S}"><si><t>Item</t></si><si><t>Price</t></si></sst>',
    "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{S}"><sheetData><row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
    f'<row><c><v>12.5</v></c><c/><c t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>',
})


def test_structured_extractors():
    assert extract("docx", DOCX) == ("Scope of work\nPricing", "ok")
    assert extract("xlsx", XLSX) == ("Item\nPrice\n12.5\nnote", "ok")
    assert extract("csv", b'a,,b\n"c, d",\n') == ("a\nb\nc, d", "ok")
    assert extract("docx", b"PK\x03\x04 not a zip") == ("", "error")
    assert extract("xlsx", b"") == ("", "ok")
