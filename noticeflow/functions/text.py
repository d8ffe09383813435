"""Text classification expressions: solicitation keywords, pointer-document tests and
identifier patterns found in descriptions and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from noticeflow.functions.dates import strip_ws
from noticeflow.functions.urls import resolver_urls

# Patterns that mark a text as a solicitation (matched on the lower-cased text).
SOLICITATION_PATTERNS = [
    r"request\s+for\s+proposal",
    r"\brfp\b",
    r"request\s+for\s+quotation",
    r"\brfq\b",
    r"invitation\s+for\s+bids",
    r"\bifb\b",
    r"solicitation",
    r"procurement\s+opportunity",
    r"bid\s+opportunity",
]

# Phrases whose presence marks a real document rather than a URL pointer.
REAL_DOCUMENT_PHRASES = [
    "request for proposal", "request for quotation", "invitation for bid",
    "rfp", "rfq", "ifb", "scope of work", "specifications", "terms and conditions",
    "section 1", "section 2", "article", "whereas", "agreement", "contract",
    "vendor", "offeror", "proposal", "bid", "procurement",
    "department", "agency",
]

# Labels that prefix an RFP number, in priority order.
RFP_NUMBER_PATTERNS = [
    r"(?iU)\bGeneral\s+RFP\s+No\.?\s*(\d+)\b",
    r"(?iU)\bGeneral\s+RFP\s*(\d+)\b",
    r"(?iU)\bRFP\s+No\.?\s*(\d+)\b",
    r"(?iU)\bRFP\s*(\d+)\b",
    r"(?iU)\bSole\s+Source\s+No\.?\s*(\d+)\b",
    r"(?iU)\bSole\s+Source\s*(\d+)\b",
]
# Fallback: the first run of three or more digits.
ANY_NUMBER_PATTERN = r"(?U)(\d{3,})"
# Bid ids written after "bidid" or "bid", with an optional separator.
BID_NUMBER_PATTERNS = [r"(?i)bidid[_\-]?(\d+)", r"(?i)bid[_\-]?(\d+)"]
# Whole 4-6 digit tokens used to index records.
NUMBER_TOKEN_PATTERN = r"(?U)\b\d{4,6}\b"


def is_blank(text: Column) -> Column:
    return strip_ws(F.coalesce(text, F.lit(""))) == ""


def is_solicitation(text: Column) -> Column:
    """True when any solicitation pattern matches; empty, blank and NULL text give false."""
    pattern = "(?U)" + "|".join(SOLICITATION_PATTERNS)
    return F.coalesce(F.lower(text).rlike(pattern), F.lit(False)) & ~is_blank(text)


def keyword_count(text: Column) -> Column:
    """How many real-document phrases occur as substrings of the lower-cased text."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    hits = [F.when(F.instr(lowered, p) > 0, 1).otherwise(0) for p in REAL_DOCUMENT_PHRASES]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def pointer_columns(text: Column) -> dict[str, Column]:
    """URLs, residual text, keyword count and pointer flag of an extracted text.

    A pointer is a non-blank text with at least one URL that is either short
    with almost nothing besides the URLs, or has fewer than two document phrases.
    """
    t = F.coalesce(text, F.lit(""))
    urls = resolver_urls(t)
    stripped = strip_ws(t)
    # One URL may begin another, so the longest go first.
    longest_first = F.transform(F.array_sort(F.transform(urls, lambda u: F.struct(-F.length(u), u.alias("url")))), lambda p: p["url"])
    without = F.aggregate(longest_first, stripped, lambda acc, u: F.replace(acc, u, F.lit("")))
    residual = strip_ws(F.regexp_replace(without, r"(?U)\s+", " "))
    kw = keyword_count(t)
    pointer = (
        ~is_blank(t)
        & (F.size(urls) > 0)
        & (((F.length(stripped) < 500) & (F.length(residual) < 100)) | (kw < 2))
    )
    return {"urls": urls, "residual": residual, "keyword_count": kw, "is_pointer": pointer}


def rfp_number(text: Column) -> Column:
    """RFP number by label priority, else the first run of 3+ digits, else NULL."""
    candidates = [
        F.nullif(F.regexp_extract(text, p, 1), F.lit("")) for p in RFP_NUMBER_PATTERNS
    ]
    candidates.append(F.nullif(F.regexp_extract(text, ANY_NUMBER_PATTERN, 1), F.lit("")))
    return F.coalesce(*candidates)


def bid_number(text: Column) -> Column:
    """Digits after ``bidid`` or else ``bid`` (any case), else NULL."""
    return F.coalesce(
        *[F.nullif(F.regexp_extract(text, p, 1), F.lit("")) for p in BID_NUMBER_PATTERNS]
    )


def number_tokens(text: Column) -> Column:
    """Distinct whole 4-6 digit tokens of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(NUMBER_TOKEN_PATTERN), 0))
